SELECT if(grouping(source) = 1, 'all', 'source') AS scope, source, count(*) AS total_classes,
    count(*) FILTER (is_cancelled) AS cancelled_classes,
    count(*) FILTER (is_past) AS past_classes,
    count(*) FILTER (start_ts > ${as_of}) AS future_classes,
    count(*) FILTER (start_ts > ${as_of} AND NOT is_cancelled) AS upcoming_classes,
    min(start_ts) AS earliest_class, max(start_ts) AS latest_class
FROM silver_classes
GROUP BY ROLLUP (source)
