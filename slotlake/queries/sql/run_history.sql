SELECT r.source, started_at, count(*) AS classes_scraped
FROM scrape_runs r JOIN schedule_snapshots USING (run_id)
GROUP BY 1, 2
ORDER BY started_at DESC
