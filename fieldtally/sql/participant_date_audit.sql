WITH p AS (
  SELECT user_id, project_code, first_list, latest_list,
    try_strptime(regexp_extract(first_list, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', ['m','d','y','h','mi']).y || '-' ||
      lpad(regexp_extract(first_list, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', ['m','d','y','h','mi']).m, 2, '0') || '-' ||
      lpad(regexp_extract(first_list, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', ['m','d','y','h','mi']).d, 2, '0') || ' ' ||
      lpad(regexp_extract(first_list, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', ['m','d','y','h','mi']).h, 2, '0') || ':' ||
      regexp_extract(first_list, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', ['m','d','y','h','mi']).mi,
      '%Y-%m-%d %H:%M') IS NULL AS bad_first,
    try_strptime(regexp_extract(latest_list, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', ['m','d','y','h','mi']).y || '-' ||
      lpad(regexp_extract(latest_list, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', ['m','d','y','h','mi']).m, 2, '0') || '-' ||
      lpad(regexp_extract(latest_list, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', ['m','d','y','h','mi']).d, 2, '0') || ' ' ||
      lpad(regexp_extract(latest_list, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', ['m','d','y','h','mi']).h, 2, '0') || ':' ||
      regexp_extract(latest_list, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', ['m','d','y','h','mi']).mi,
      '%Y-%m-%d %H:%M') IS NULL AS bad_latest
  FROM participants
)
SELECT * FROM p WHERE bad_first OR bad_latest
