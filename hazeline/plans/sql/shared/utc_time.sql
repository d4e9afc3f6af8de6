-- The UTC instant of `recorded_text`, as an expression.
CASE WHEN regexp_full_match(
    recorded_text,
    ' *\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
        || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))? *'
) AND trim(recorded_text) NOT LIKE '0000%' THEN
    try_cast(regexp_extract(recorded_text, '\d.{18}(\.\d+)?') AS TIMESTAMP) - to_minutes(coalesce(
        if(regexp_matches(recorded_text, '-\d\d:\d\d *$'), -1, 1) * (
            try_cast(regexp_extract(recorded_text, '[+-](\d\d):\d\d *$', 1) AS INTEGER) * 60
            + try_cast(regexp_extract(recorded_text, '[+-]\d\d:(\d\d) *$', 1) AS INTEGER)
        ),
        0
    ))
END
