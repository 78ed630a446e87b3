WITH bins AS (
    SELECT source, unnest(range(31))::INTEGER AS days_in_advance
    FROM (SELECT DISTINCT source FROM schedule_snapshots WHERE ${family} IN ('list', 'card', 'modal'))
)
SELECT source, days_in_advance, count(readable_key) AS classes
FROM bins LEFT JOIN (${booking_lead_times}) USING (source, days_in_advance)
GROUP BY source, days_in_advance
