(SELECT coalesce(max(completed_at), ${as_of} - INTERVAL 24 HOUR)
 FROM silver_aggregation_log WHERE status = 'completed')
