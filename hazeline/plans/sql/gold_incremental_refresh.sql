WITH arrivals AS (
    SELECT
        city,
        recorded_at::DATE AS report_date,
        count(*) FILTER (processed_at >= '2025-03-03') AS new_rows,
        count(*) FILTER (processed_at < '2025-03-03') AS old_rows
    FROM silver_history
    GROUP BY ALL
)
SELECT
    * EXCLUDE (old_rows),
    CASE WHEN new_rows = 0 THEN 'kept' WHEN old_rows = 0 THEN 'inserted' ELSE 'updated' END
        AS merge_action
FROM ({{silver_to_gold}}) JOIN arrivals USING (city, report_date)
