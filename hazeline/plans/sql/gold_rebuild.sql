-- Without `daily_id` and `created_at`, whose values are arbitrary.
WITH silver AS ({{shared/silver}})
{{shared/warehouse_gold}}
