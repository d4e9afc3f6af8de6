-- The dashboard's unrounded figures from `silver`.
SELECT * EXCLUDE (indexed_count) REPLACE (indexed_count AS reading_count)
FROM ({{shared/daily_figures}})
WHERE city IS NOT NULL AND report_date IS NOT NULL
