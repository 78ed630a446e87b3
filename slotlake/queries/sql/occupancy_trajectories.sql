SELECT id, source, start_ts, end_ts, instructor, step, scraped_at, spots_available, capacity
FROM (${series_steps})
WHERE observations >= 2 AND step > -10
