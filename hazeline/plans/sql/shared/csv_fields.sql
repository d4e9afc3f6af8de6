-- Each well-quoted CSV line as the lists `f` of its fields and `n` of their numeric values.
WITH split AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS written
    FROM bronze_csv_lines
)
SELECT
    line_id,
    feed,
    [nullif(if(w LIKE '"%', replace(w[2:-2], '""', '"'), w), '') FOR w IN written] AS f,
    [nullif(try_cast(v AS DOUBLE), 'NaN') FOR v IN f] AS n,
    [v IS NULL OR regexp_full_match(v, 'NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') FOR v IN f]
        AS is_number
FROM split
WHERE array_to_string(written, ',') = line_text
