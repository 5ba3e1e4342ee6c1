-- One row per log_id: the copy that arrived first, with its arrival time.
SELECT log_id, ts, payload, shipper, ingested_at
FROM access_log
QUALIFY row_number() OVER (
    PARTITION BY log_id
    ORDER BY ingested_at, ts NULLS FIRST, payload NULLS FIRST, shipper NULLS FIRST
) = 1
