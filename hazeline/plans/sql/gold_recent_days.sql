WITH silver AS (SELECT * FROM ({{shared/silver}}) WHERE recorded_at >= '2025-03-01 18:00:00')
{{shared/gold}}
