SELECT replace(replace(url_encode(source), '.', '%2E'), '~', '%7E') || '_processed_20250702.csv'
    AS file_name, *
FROM silver_classes
