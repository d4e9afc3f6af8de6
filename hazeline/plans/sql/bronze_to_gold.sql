WITH silver AS ({{bronze_to_silver}})
{{shared/gold}}
