-- Open shops at both ends of eight quarters, and the periods that begin in between, counted one by one.
WITH lines AS (
    SELECT source_file, line_no,
           regexp_replace(shop_id_raw, '^\s+|\s+$', '', 'g') AS id_text,
           regexp_replace(date_raw, '^\s+|\s+$', '', 'g') AS date_text,
           regexp_replace(n_trans_raw, '^\s+|\s+$', '', 'g') AS count_text
    FROM shop_daily_feed
),
parsed AS (
    SELECT source_file, line_no, id_text,
           CASE WHEN regexp_full_match(id_text, '[0-9]+') THEN try_cast(id_text AS BIGINT) END AS shop_id,
           CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?')
                THEN try_cast(substr(date_text, 1, 10) AS DATE) END AS trans_date,
           CASE WHEN regexp_full_match(count_text, '-?[0-9]+') THEN try_cast(count_text AS BIGINT) END AS n_trans
    FROM lines
),
classified AS (
    SELECT *, CASE WHEN upper(id_text) = 'SHOP_ID' THEN 'header'
                   WHEN shop_id IS NULL THEN 'bad_shop_id'
                   WHEN trans_date IS NULL THEN 'bad_date' END AS reason
    FROM parsed
),
days AS (
    SELECT shop_id, trans_date AS day FROM shop_daily
    WHERE shop_id IS NOT NULL AND trans_date IS NOT NULL
    UNION
    SELECT shop_id, trans_date FROM classified WHERE reason IS NULL
),
stepped AS (
    SELECT shop_id, day, lag(day) OVER (PARTITION BY shop_id ORDER BY day) AS prev_day
    FROM days
),
numbered AS (
    SELECT shop_id, day, prev_day,
           sum(CASE WHEN day - prev_day >= 30 THEN 1 ELSE 0 END)
               OVER (PARTITION BY shop_id ORDER BY day) AS n_gaps
    FROM stepped
),
open_periods AS (
    SELECT shop_id, n_gaps, min(day) AS first_day, max(day) AS last_day,
           max(n_gaps) OVER (PARTITION BY shop_id) AS last_n_gaps
    FROM numbered
    GROUP BY shop_id, n_gaps
),
history AS (
    SELECT shop_id, 'open' AS status, first_day AS valid_from,
           CASE WHEN n_gaps = last_n_gaps THEN DATE '9999-12-31' ELSE last_day END AS valid_to
    FROM open_periods
    UNION ALL
    SELECT shop_id, 'closed', prev_day + 1, day - 1
    FROM numbered
    WHERE day - prev_day >= 30
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY valid_from) AS n FROM history
),
quarters (quarter, q_start) AS (
    VALUES ('Q1 2021', DATE '2021-01-01'), ('Q2 2021', DATE '2021-04-01'), ('Q3 2021', DATE '2021-07-01'),
           ('Q4 2021', DATE '2021-10-01'), ('Q1 2022', DATE '2022-01-01'), ('Q2 2022', DATE '2022-04-01'),
           ('Q3 2022', DATE '2022-07-01'), ('Q4 2022', DATE '2022-10-01')
),
bounds AS (
    SELECT quarter, q_start, CAST(q_start + INTERVAL 3 MONTH AS DATE) AS next FROM quarters
)
SELECT b.quarter, b.q_start,
       count(*) FILTER (status = 'open' AND b.q_start BETWEEN valid_from AND valid_to) AS n_open,
       count(*) FILTER (n = 1 AND valid_from > b.q_start AND valid_from <= b.next) AS n_new,
       count(*) FILTER (status = 'closed' AND valid_from > b.q_start AND valid_from <= b.next) AS n_closed,
       count(*) FILTER (status = 'open' AND n > 1 AND valid_from > b.q_start AND valid_from <= b.next) AS n_reopened,
       count(*) FILTER (status = 'open' AND b.next BETWEEN valid_from AND valid_to) AS n_open_next
FROM bounds b LEFT JOIN ranked ON true
GROUP BY b.quarter, b.q_start
