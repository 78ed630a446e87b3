-- Snapshots with their parsed item, the texts that studies read from it, and the cleaned date.
WITH parsed AS (
    SELECT *, ${family} AS family, ${item} AS item, timezone('UTC', scraped_at)::DATE AS scraped_on
    FROM schedule_snapshots
), texts AS (
    SELECT *,
        item ->> 'date' AS date_text,
        trim(item ->> 'date', ${blanks}) AS bare,
        CASE family WHEN 'card' THEN item ->> 'hour' ELSE item ->> 'time' END AS slot,
        CASE family WHEN 'modal' THEN item ->> 'capacity' ELSE item ->> 'availability' END AS occupancy,
        lower(regexp_extract(item ->> 'date', ${day_and_word}, 2)) AS word
    FROM parsed
)
SELECT * EXCLUDE (bare, word),
    CASE
        WHEN upper(bare) = 'TODAY' THEN scraped_on
        WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
            THEN try_strptime(bare, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])::DATE
        WHEN regexp_full_match(bare, '\d\d?/\d\d?/\d{4}') THEN try_strptime(bare, '%d/%m/%Y')::DATE
        ELSE try_strptime(
            year(scraped_on) || '-'
            || coalesce(list_position(${english_months}, word), list_position(${dutch_months}, word))
            || '-' || regexp_extract(bare, ${day_and_word}, 1),
            '%Y-%m-%d'
        )::DATE
    END AS class_date
FROM texts
