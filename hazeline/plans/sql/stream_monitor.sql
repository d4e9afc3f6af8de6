WITH silver AS (SELECT * FROM ({{shared/silver}}) WHERE city IS NOT NULL)
{{shared/snapshot}}
