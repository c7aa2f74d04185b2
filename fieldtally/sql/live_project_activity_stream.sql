SELECT proj_id, date_trunc('hour', obs_start) AS window_start,
       count(DISTINCT sub_id) AS checklists, count(DISTINCT user_id) AS users,
       count(DISTINCT obs_id) AS n_obs, max(loaded_at) AS last_loaded
FROM observations GROUP BY ALL
