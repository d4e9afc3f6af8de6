-- The index and labels of the outer row's `pm25` by the closed bands, for a lateral join.
SELECT
    printf('%.1f', (i_hi - i_lo) / (c_hi - c_lo) * (c - c_lo) + i_lo)::DOUBLE AS aqi,
    category,
    risk
FROM ({{shared/bands}}), (SELECT least(greatest(pm25, 0), 500.4) AS c)
WHERE NOT isnan(pm25) AND (c BETWEEN c_lo AND c_hi OR i_hi = 500)
ORDER BY i_lo
LIMIT 1
