-- Gold from `silver` by the warehouse rules.
SELECT * EXCLUDE (indexed_count) REPLACE (
    round(round(avg_aqi * 1e6) / 1e5) / 10 AS avg_aqi,
    round(round(avg_pm25 * 1e6) / 1e5) / 10 AS avg_pm25,
    round(round(avg_co2 * 1e6) / 1e5) / 10 AS avg_co2
)
FROM ({{shared/daily_figures}})
