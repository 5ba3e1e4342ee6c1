-- Store rows with no data:json cell, with their distinct (family, qualifier, version) count.
WITH cells AS (
    SELECT DISTINCT row_key, family, qualifier, version FROM log_cells
),
per_row AS (
    SELECT row_key,
           count(*) AS cells,
           bool_or(family = 'data' AND qualifier = 'json') AS has_log,
           ('0x' || left(hex(row_key), 16))::UBIGINT::HUGEINT AS key_time
    FROM cells
    GROUP BY row_key
)
SELECT lower(hex(row_key)) AS row_key_hex,
       make_timestamp((CASE WHEN key_time >= 9223372036854775808
                            THEN key_time - 18446744073709551616
                            ELSE key_time END)::BIGINT * 1000) AS ts,
       cells::BIGINT AS cells
FROM per_row
WHERE NOT has_log
