SELECT id, source, start_ts, end_ts, instructor, step, scraped_at, spots_available,
    (dense_rank() OVER (
        PARTITION BY source ORDER BY observations DESC, start_ts, end_ts, instructor
    ))::INTEGER AS class_rank,
    observations
FROM (${series_steps})
QUALIFY class_rank <= 12 AND observations >= 2 AND step > -10
