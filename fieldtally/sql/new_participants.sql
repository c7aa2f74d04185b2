WITH
-- @event_table
,
-- @contest_pools
SELECT * FROM new_t
