-- The PM2.5 breakpoints; `below` is the upper concentration of the band before.
SELECT * FROM (VALUES
    ('-inf'::DOUBLE, 0.0::DOUBLE, 12.0::DOUBLE, 0, 50, 'Good', 'LOW'),
    (12.0, 12.1, 35.4, 51, 100, 'Moderate', 'LOW'),
    (35.4, 35.5, 55.4, 101, 150, 'Unhealthy for Sensitive', 'MEDIUM'),
    (55.4, 55.5, 150.4, 151, 200, 'Unhealthy', 'HIGH'),
    (150.4, 150.5, 250.4, 201, 300, 'Very Unhealthy', 'HIGH'),
    (250.4, 250.5, 500.4, 301, 500, 'Hazardous', 'CRITICAL')
) AS bands (below, c_lo, c_hi, i_lo, i_hi, category, risk)
