WITH bronze AS (FROM schedule_snapshots)
SELECT id, source, capacity, spots_available, counts_repaired AS repaired FROM (${repaired})
