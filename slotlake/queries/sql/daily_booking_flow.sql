WITH readings AS (
    SELECT *, dense_rank() OVER (ORDER BY source, start_ts, class_name, instructor, location) AS class
    FROM occupancy_polls
    WHERE capacity > 0 AND spots_available BETWEEN 0 AND capacity AND scraped_at < start_ts
    QUALIFY id = min(id) OVER (
        PARTITION BY source, start_ts, class_name, instructor, location, scraped_at
    )
), smoothed AS (
    SELECT *, if(count(*) OVER around = 3, median(spots_available) OVER around, spots_available)::BIGINT
        AS places
    FROM readings
    WINDOW around AS (PARTITION BY class ORDER BY scraped_at ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)
), verdicts AS (
    SELECT source, count_if(last < first) >= greatest(5, 2 * count_if(last > first)) AS counts_free
    FROM (
        SELECT source, arg_min(places, scraped_at) AS first, arg_max(places, scraped_at) AS last
        FROM smoothed GROUP BY source, class
    )
    GROUP BY source
), changes AS (
    SELECT *, booked - lag(booked) OVER (PARTITION BY class ORDER BY scraped_at) AS change
    FROM (
        SELECT *, if(counts_free, capacity - places, places) AS booked
        FROM smoothed JOIN verdicts USING (source)
    )
)
SELECT source, timezone('UTC', scraped_at)::DATE AS booking_date, counts_free,
    count(DISTINCT class) AS classes,
    sum(greatest(change, 0))::BIGINT AS places_booked,
    sum(greatest(-change, 0))::BIGINT AS places_released
FROM changes WHERE change IS NOT NULL
GROUP BY ALL
