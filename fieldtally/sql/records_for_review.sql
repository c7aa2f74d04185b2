WITH rows AS (SELECT DISTINCT * FROM observations),
usual AS (
  SELECT proj_id, primary_com_name, median(how_many) AS usual_count, count(DISTINCT user_id) AS observers
  FROM rows GROUP BY ALL
)
SELECT r.obs_id, r.sub_id, r.user_id, r.proj_id, r.primary_com_name, r.how_many, u.usual_count, u.observers,
  coalesce(r.how_many > 10 * u.usual_count, false) AS high_count, u.observers = 1 AS sole_observer
FROM rows r JOIN usual u ON r.proj_id IS NOT DISTINCT FROM u.proj_id AND r.primary_com_name IS NOT DISTINCT FROM u.primary_com_name
WHERE coalesce(r.how_many > 10 * u.usual_count, false) OR u.observers = 1
