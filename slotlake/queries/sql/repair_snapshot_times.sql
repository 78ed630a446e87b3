WITH bronze AS (FROM schedule_snapshots)
SELECT id, source, start_ts, end_ts, times_repaired AS repaired FROM (${repaired})
