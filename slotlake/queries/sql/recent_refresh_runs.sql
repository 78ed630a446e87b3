SELECT list_name,
    (row_number() OVER (PARTITION BY list_name ORDER BY started_at DESC, id))::INTEGER AS position,
    id, run_id, started_at, completed_at, status, records_processed, records_inserted, records_updated,
    records_cancelled, error_message
FROM (SELECT *, unnest(['recent', 'failed']) AS list_name FROM silver_aggregation_log)
WHERE list_name = 'recent' OR status = 'failed'
QUALIFY position <= if(list_name = 'recent', 10, 5)
