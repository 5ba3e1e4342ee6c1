WITH sums AS (
    SELECT run_date, dimension, report_key, sum(counter) AS counter
    FROM published_reports GROUP BY run_date, dimension, report_key
), published AS (
    SELECT DISTINCT run_date, dimension FROM published_reports
), compared AS (
    SELECT s.*,
        (SELECT count(*) FROM published p WHERE p.dimension = s.dimension
            AND p.run_date BETWEEN s.run_date - 7 AND s.run_date - 1) AS days,
        (SELECT coalesce(sum(b.counter), 0) FROM sums b WHERE b.dimension = s.dimension
            AND b.report_key = s.report_key AND b.run_date BETWEEN s.run_date - 7 AND s.run_date - 1) AS total
    FROM sums s
)
SELECT run_date, dimension, report_key, counter::BIGINT AS counter, total::DOUBLE / days AS baseline
FROM compared
WHERE days > 0 AND counter >= 50 AND counter * days > 3 * total
