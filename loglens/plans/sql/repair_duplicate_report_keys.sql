-- One row per (run_date, dimension, report_key) of the snapshot, counters of repeated keys summed.
SELECT run_date, dimension, report_key, sum(counter)::BIGINT AS counter
FROM published_reports
GROUP BY run_date, dimension, report_key
