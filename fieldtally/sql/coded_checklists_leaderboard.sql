WITH
-- @event_table
,
-- @contest_pools
SELECT * FROM board_t WHERE contest = 'Atlas Checklists'
