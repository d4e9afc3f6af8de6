-- Gold from `silver`.
SELECT
    city,
    report_date,
    round_even(round(COLUMNS('^(avg|max|min)_.*') * 1e6) / 1e5, 0) / 10,
    dominant_risk,
    reading_count
FROM ({{shared/daily_figures}})
WHERE city IS NOT NULL AND report_date IS NOT NULL
