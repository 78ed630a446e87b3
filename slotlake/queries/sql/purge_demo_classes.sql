SELECT source, count(*) FILTER (starts_with(source_run_id, 'demo_run_')) AS deleted,
    count(*) - deleted AS remaining
FROM silver_classes
GROUP BY source
