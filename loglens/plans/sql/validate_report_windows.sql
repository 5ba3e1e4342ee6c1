-- Each requested window: both texts parsed as local times of its zone, then classified.
WITH texts AS (
    SELECT window_id, coalesce(time_zone, 'UTC') AS zone,
           regexp_extract(start_text,
               '^([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$',
               ['y', 'mo', 'd', 'h', 'mi', 's']) AS a,
           regexp_extract(stop_text,
               '^([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$',
               ['y', 'mo', 'd', 'h', 'mi', 's']) AS b
    FROM report_windows
),
fields AS (
    SELECT window_id, zone,
           try_cast(a.y AS INTEGER) AS ay, try_cast(a.mo AS INTEGER) AS amo, try_cast(a.d AS INTEGER) AS ad,
           try_cast(a.h AS INTEGER) AS ah, try_cast(a.mi AS INTEGER) AS ami, try_cast(a.s AS INTEGER) AS asec,
           try_cast(b.y AS INTEGER) AS b_y, try_cast(b.mo AS INTEGER) AS bmo, try_cast(b.d AS INTEGER) AS bd,
           try_cast(b.h AS INTEGER) AS bh, try_cast(b.mi AS INTEGER) AS bmi, try_cast(b.s AS INTEGER) AS bsec
    FROM texts
),
valid AS (
    SELECT *,
           (ay IS NOT NULL AND amo BETWEEN 1 AND 12 AND ad >= 1 AND ad <= CASE WHEN amo BETWEEN 1 AND 12 THEN day(last_day(make_date(ay, amo, 1))) END
            AND ah BETWEEN 0 AND 23 AND ami BETWEEN 0 AND 59 AND asec BETWEEN 0 AND 59) AS a_ok,
           (b_y IS NOT NULL AND bmo BETWEEN 1 AND 12 AND bd >= 1 AND bd <= CASE WHEN bmo BETWEEN 1 AND 12 THEN day(last_day(make_date(b_y, bmo, 1))) END
            AND bh BETWEEN 0 AND 23 AND bmi BETWEEN 0 AND 59 AND bsec BETWEEN 0 AND 59) AS b_ok
    FROM fields
),
instants AS (
    SELECT window_id,
           CASE WHEN a_ok THEN make_timestamptz(ay, amo, ad, ah, ami, asec, zone) END AS start_ts,
           CASE WHEN b_ok THEN make_timestamptz(b_y, bmo, bd, bh, bmi, bsec, zone) END AS stop_ts
    FROM valid
)
SELECT window_id, start_ts, stop_ts,
       CASE WHEN start_ts IS NULL OR stop_ts IS NULL THEN 'unparsable'
            WHEN stop_ts < start_ts THEN 'reversed'
            WHEN stop_ts = start_ts THEN 'empty'
            WHEN start_ts < TIMESTAMPTZ '1970-01-01 00:00:00+00' THEN 'before_epoch'
            ELSE 'ok' END AS status
FROM instants
