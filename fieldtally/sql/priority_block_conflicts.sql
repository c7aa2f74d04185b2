WITH pairs AS (
  SELECT DISTINCT replace(atlas_block, 'o', '') AS block, atlas_block, state, priority FROM priority_blocks
)
SELECT block,
       count(DISTINCT (state, priority)) AS n_variants,
       count(DISTINCT atlas_block) AS raw_ids,
       array_to_string(list_sort(list(DISTINCT coalesce(state, 'NA'))), ',') AS states,
       array_to_string(list_sort(list(DISTINCT coalesce(priority, 'NA'))), ',') AS priorities
FROM pairs GROUP BY block
HAVING count(DISTINCT (state, priority)) >= 2
