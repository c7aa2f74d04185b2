WITH
-- @event_table
SELECT block, block_effort, state, priority FROM dim_t
