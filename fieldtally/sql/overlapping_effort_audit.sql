WITH
-- @event_table
, spans AS (
  SELECT sub_id, user_id, epoch_us(obs_start) AS s, epoch_us(obs_start) + 1000000 * CAST(round(duration_hrs * 3600) AS BIGINT) AS e
  FROM E WHERE _first AND sub_id IS NOT NULL AND round(duration_hrs * 3600) > 0
),
-- Of each span, in order of start, the part that no earlier one covers.
fresh AS (
  SELECT *, greatest(e - greatest(s, coalesce(max(e) OVER (PARTITION BY user_id ORDER BY s, e, sub_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), s)), 0) AS own
  FROM spans
),
most AS (
  SELECT user_id, max(n) AS most_at_once FROM (
    SELECT a.user_id, a.sub_id, count(*) AS n FROM spans a JOIN spans b ON a.user_id = b.user_id AND b.s <= a.s AND a.s < b.e
    GROUP BY a.user_id, a.sub_id)
  GROUP BY user_id
)
SELECT user_id, count(*) AS checklists, sum(e - s) / 3.6e9 AS claimed_hours, sum(own) / 3.6e9 AS clock_hours,
       (sum(e - s) - sum(own)) / 3.6e9 AS double_hours, most_at_once
FROM fresh JOIN most USING (user_id) WHERE most_at_once > 1 GROUP BY user_id, most_at_once
