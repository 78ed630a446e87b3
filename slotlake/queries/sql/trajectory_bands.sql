WITH series AS (
    SELECT source, list(100 * spots_available::DOUBLE / nullif(capacity, 0) ORDER BY step DESC) AS fills,
        max(count(*)) OVER (PARTITION BY source) AS longest
    FROM (${occupancy_trajectories})
    GROUP BY source, start_ts, end_ts, instructor
), padded AS (
    SELECT source, -back::INTEGER AS step, fills[least(back + 1, len(fills))] AS fill
    FROM (SELECT *, unnest(range(longest)) AS back FROM series)
)
SELECT source, step, count(fill) AS series_count, avg(fill) AS mean_pct,
    quantile_cont(fill, 0.25) AS p25_pct, quantile_cont(fill, 0.75) AS p75_pct
FROM padded
GROUP BY source, step
