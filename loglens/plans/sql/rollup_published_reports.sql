-- Published counters summed over the run dates 2026-11-09 to 2026-11-15, with the days each key appears.
SELECT dimension, report_key,
       sum(counter)::BIGINT AS counter,
       count(DISTINCT run_date)::INTEGER AS days
FROM published_reports
WHERE run_date BETWEEN DATE '2026-11-09' AND DATE '2026-11-15'
GROUP BY dimension, report_key
