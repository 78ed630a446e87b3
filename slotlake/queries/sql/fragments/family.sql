regexp_extract(source, '^(list|card|modal|grid)-', 1)
