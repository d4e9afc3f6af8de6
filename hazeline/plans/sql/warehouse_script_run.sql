WITH silver AS (
    SELECT * FROM ({{sensor_silver_warehouse}})
    UNION ALL
    SELECT * FROM ({{station_silver_warehouse}})
)
{{shared/warehouse_gold}}
