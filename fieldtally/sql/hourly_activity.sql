SELECT proj_id, date_trunc('hour', obs_start) AS hour, count(DISTINCT sub_id) AS checklists,
       count(DISTINCT user_id) AS users,
       CAST(coalesce(sum(CAST(duration_hrs AS DECIMAL(38, 18))), 0) AS DOUBLE) AS hours,
       count(DISTINCT CASE WHEN nocturnal = 1 THEN sub_id END) AS nocturnal
FROM (SELECT DISTINCT * FROM checklists)
WHERE obs_start >= TIMESTAMP '2021-06-25 18:00:00' AND obs_start < TIMESTAMP '2021-06-28 00:00:00'
GROUP BY ALL
