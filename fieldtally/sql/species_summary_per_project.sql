SELECT proj_id, primary_com_name, count(DISTINCT obs_id) AS n_obs,
       count(DISTINCT sub_id) AS checklists, count(DISTINCT user_id) AS users,
       CAST(coalesce(sum(how_many), 0) AS BIGINT) AS individuals,
       count(DISTINCT CASE WHEN category_code = 'C4' THEN obs_id END) AS confirmed_obs
FROM (SELECT DISTINCT * FROM observations) GROUP BY proj_id, primary_com_name
