WITH fresh AS ({{sensor_silver}}), held AS ({{shared/silver}})
SELECT *, if(stored_id IS NULL, 'inserted', 'updated') AS merge_action
FROM (
    SELECT *, (
        SELECT min(clean_id)
        FROM held
        WHERE held.source = fresh.source
            AND held.sensor_id IS NOT DISTINCT FROM fresh.sensor_id
            AND held.recorded_at IS NOT DISTINCT FROM fresh.recorded_at
    ) AS stored_id
    FROM fresh
)
UNION ALL
SELECT * EXCLUDE (clean_id, processed_at), clean_id, 'kept'
FROM held ANTI JOIN fresh
    ON held.source = fresh.source
    AND held.sensor_id IS NOT DISTINCT FROM fresh.sensor_id
    AND held.recorded_at IS NOT DISTINCT FROM fresh.recorded_at
