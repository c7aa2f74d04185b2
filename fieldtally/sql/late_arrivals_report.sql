SELECT proj_id, count(*) AS n_rows,
       count(*) FILTER (WHERE loaded_at >= TIMESTAMP '2021-06-28 00:00:00') AS late_rows,
       count(DISTINCT CASE WHEN loaded_at >= TIMESTAMP '2021-06-28 00:00:00' THEN sub_id END) AS late_checklists,
       max(date_diff('microsecond', obs_start, loaded_at) / 3.6e9) AS max_lag_hours,
       max(loaded_at) AS last_loaded
FROM (SELECT DISTINCT * FROM observations) GROUP BY proj_id
