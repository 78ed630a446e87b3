SELECT id, source,
    class_date || '_' || slot || '_' || CASE family
        WHEN 'list' THEN (item ->> 'class_name') || '_' || (item ->> 'location')
        WHEN 'card' THEN (item ->> 'instructor') || '_' || (item ->> 'name')
        ELSE item ->> 'instructor'
    END AS readable_key
FROM (${observations})
WHERE family IN ('list', 'card', 'modal')
