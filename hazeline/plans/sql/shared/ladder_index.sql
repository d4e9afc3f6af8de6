-- The index and labels of the outer row's `pm25` by upper bounds, for a lateral join.
SELECT
    round(round(((i_hi - i_lo) / (c_hi - c_lo) * (c - c_lo) + i_lo) * 1e6) / 1e5) / 10 AS aqi,
    category,
    risk
FROM ({{shared/bands}}), (SELECT least(pm25, 500.4) AS c)
WHERE NOT isnan(pm25) AND (c > below OR i_lo = 0) AND c <= c_hi
