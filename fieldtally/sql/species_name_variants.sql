WITH names AS (
  SELECT primary_com_name AS raw_name FROM observations WHERE primary_com_name IS NOT NULL
  UNION SELECT common_name FROM priority_species WHERE common_name IS NOT NULL
),
f AS (
  SELECT raw_name, lower(replace(regexp_replace(regexp_replace(raw_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '’', '''')) AS folded
  FROM names
),
g AS (SELECT folded FROM f GROUP BY folded HAVING count(DISTINCT raw_name) >= 2)
SELECT f.raw_name, f.folded,
  (SELECT count(*) FROM observations o WHERE o.primary_com_name = f.raw_name) AS obs_rows,
  f.raw_name IN (SELECT common_name FROM priority_species WHERE common_name IS NOT NULL) AS in_priority_list
FROM f WHERE f.folded IN (SELECT folded FROM g)
