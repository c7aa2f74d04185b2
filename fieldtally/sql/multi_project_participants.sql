WITH r AS (SELECT DISTINCT user_id, project_code FROM participants WHERE project_code IS NOT NULL),
u AS (
  SELECT user_id, count(*) AS n_projects, array_to_string(list_sort(list(project_code)), ',') AS project_codes
  FROM r GROUP BY user_id HAVING count(*) >= 2
),
c AS (SELECT user_id, count(DISTINCT proj_id) AS n FROM checklists GROUP BY user_id)
SELECT u.user_id, u.n_projects, u.project_codes, coalesce(c.n, 0) AS checklist_projects
FROM u LEFT JOIN c ON u.user_id = c.user_id
