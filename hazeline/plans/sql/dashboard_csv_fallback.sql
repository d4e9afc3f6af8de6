WITH silver AS (
    SELECT * REPLACE (nullif(city, '') AS city, nullif(health_risk, '') AS health_risk)
    FROM ({{shared/silver}})
)
SELECT *, 'Local CSV' AS origin FROM ({{shared/live_gold}})
