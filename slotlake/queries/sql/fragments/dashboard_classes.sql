-- The classes of the dashboard's default selection, with their fill.
SELECT *, 100 * spots_available::DOUBLE / nullif(capacity, 0) AS fill
FROM silver_classes
WHERE start_ts BETWEEN TIMESTAMPTZ '2025-04-03 00:00:00+00' AND TIMESTAMPTZ '2025-08-01 00:00:00+00'
    AND source NOT ILIKE '%test%'
