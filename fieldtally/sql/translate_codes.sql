SELECT o.obs_id, o.sub_id, o.breeding_code, c.PUBLIC
FROM observations o LEFT JOIN code_map c ON o.breeding_code = c.INTERNAL
