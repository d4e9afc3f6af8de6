WITH silver AS ({{shared/silver}})
{{shared/live_gold}}
