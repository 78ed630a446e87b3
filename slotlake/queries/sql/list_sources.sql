SELECT DISTINCT source FROM silver_classes WHERE source NOT ILIKE '%test%' ORDER BY source
