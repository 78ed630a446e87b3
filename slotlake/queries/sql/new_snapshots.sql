SELECT id, run_id, s.source, scraped_at, started_at AS run_started_at, git_sha
FROM schedule_snapshots s JOIN scrape_runs USING (run_id)
WHERE scraped_at > ${mark}
