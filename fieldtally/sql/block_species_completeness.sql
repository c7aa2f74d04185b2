WITH o AS (
  SELECT DISTINCT replace(block, 'o', '') AS block, sub_id,
    lower(replace(regexp_replace(regexp_replace(primary_com_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '’', '''')) AS species
  FROM observations WHERE all_obs_reported = 1
),
m AS (SELECT block, count(DISTINCT sub_id) AS checklists FROM o GROUP BY block),
s AS (SELECT block, species, count(DISTINCT sub_id) AS n FROM o GROUP BY block, species),
t AS (
  SELECT block, checklists, count(species) AS species_seen,
         count(species) FILTER (WHERE n = 1) AS seen_once, count(species) FILTER (WHERE n = 2) AS seen_twice
  FROM m JOIN s USING (block) GROUP BY block, checklists
),
x AS (
  SELECT *, CASE WHEN checklists > 1 THEN species_seen
    + (checklists - 1.0::DOUBLE) / checklists * seen_once * (seen_once - 1) / (2 * (seen_twice + 1)) END AS species_expected
  FROM t
)
SELECT *, species_seen / species_expected AS completeness FROM x
