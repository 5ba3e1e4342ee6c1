-- Every access-log row of the default week (UTC), repeats kept.
SELECT log_id, ts, payload, shipper, ingested_at
FROM access_log
WHERE ts >= TIMESTAMPTZ '2026-11-08 00:00:00+00'
  AND ts < TIMESTAMPTZ '2026-11-15 00:00:00+00'
