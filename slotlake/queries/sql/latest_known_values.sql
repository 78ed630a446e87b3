SELECT source, date_text, slot, item ->> 'instructor' AS instructor,
    any_value(occupancy ORDER BY scraped_at DESC, id) AS occupancy,
    any_value(item ->> 'description' ORDER BY scraped_at DESC, id) AS description,
    any_value(item ->> 'scraped_at' ORDER BY scraped_at DESC, id) AS seen_text,
    max(scraped_at) AS last_scraped_at, count(*) AS observations
FROM (${observations})
WHERE family = 'modal' AND date_text IS NOT NULL AND slot IS NOT NULL
    AND (item ->> 'instructor') IS NOT NULL
GROUP BY 1, 2, 3, 4
