SELECT source, run_id, started_at, git_sha
FROM scrape_runs
QUALIFY row_number() OVER (PARTITION BY source ORDER BY started_at DESC, run_id) = 1
