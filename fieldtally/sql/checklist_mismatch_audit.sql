WITH o AS (SELECT sub_id, list_sort(list_distinct(list(coalesce(CAST(user_id AS VARCHAR), chr(0))))) AS user_id, list_sort(list_distinct(list(coalesce(CAST(proj_id AS VARCHAR), chr(0))))) AS proj_id, list_sort(list_distinct(list(coalesce(CAST(block AS VARCHAR), chr(0))))) AS block, list_sort(list_distinct(list(coalesce(CAST(duration_hrs AS VARCHAR), chr(0))))) AS duration_hrs, list_sort(list_distinct(list(coalesce(CAST(nocturnal AS VARCHAR), chr(0))))) AS nocturnal, list_sort(list_distinct(list(coalesce(CAST(all_obs_reported AS VARCHAR), chr(0))))) AS all_obs_reported, list_sort(list_distinct(list(coalesce(CAST(obs_start AS VARCHAR), chr(0))))) AS obs_start FROM observations GROUP BY sub_id),
c AS (SELECT sub_id, list_sort(list_distinct(list(coalesce(CAST(user_id AS VARCHAR), chr(0))))) AS user_id, list_sort(list_distinct(list(coalesce(CAST(proj_id AS VARCHAR), chr(0))))) AS proj_id, list_sort(list_distinct(list(coalesce(CAST(block AS VARCHAR), chr(0))))) AS block, list_sort(list_distinct(list(coalesce(CAST(duration_hrs AS VARCHAR), chr(0))))) AS duration_hrs, list_sort(list_distinct(list(coalesce(CAST(nocturnal AS VARCHAR), chr(0))))) AS nocturnal, list_sort(list_distinct(list(coalesce(CAST(all_obs_reported AS VARCHAR), chr(0))))) AS all_obs_reported, list_sort(list_distinct(list(coalesce(CAST(obs_start AS VARCHAR), chr(0))))) AS obs_start FROM checklists GROUP BY sub_id),
j AS (
  SELECT o.sub_id, c.sub_id IS NULL AS missing,
    concat_ws(',', CASE WHEN o.user_id <> c.user_id THEN 'user_id' END,
                   CASE WHEN o.proj_id <> c.proj_id THEN 'proj_id' END,
                   CASE WHEN o.block <> c.block THEN 'block' END,
                   CASE WHEN o.duration_hrs <> c.duration_hrs THEN 'duration_hrs' END,
                   CASE WHEN o.nocturnal <> c.nocturnal THEN 'nocturnal' END,
                   CASE WHEN o.all_obs_reported <> c.all_obs_reported THEN 'all_obs_reported' END,
                   CASE WHEN o.obs_start <> c.obs_start THEN 'obs_start' END) AS differ
  FROM o LEFT JOIN c ON o.sub_id = c.sub_id
)
SELECT sub_id, CASE WHEN missing THEN 'no_checklist_row' ELSE 'attribute_mismatch' END AS issue,
       CASE WHEN missing THEN NULL ELSE differ END AS columns_differ
FROM j WHERE missing OR differ <> ''
