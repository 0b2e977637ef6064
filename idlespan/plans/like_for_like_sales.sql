-- Sales of each quarter and of the one a year before, over shops open on every day of both.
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
           CASE WHEN n_gaps = last_n_gaps AND DATE '2022-12-31' - last_day < 30 THEN DATE '9999-12-31' ELSE last_day END AS valid_to
    FROM open_periods
    UNION ALL
    SELECT shop_id, 'closed', prev_day + 1, day - 1
    FROM numbered
    WHERE day - prev_day >= 30
),
compared AS (
    SELECT q.quarter, q.q_start, b.q_start AS before_start
    FROM report_quarters q JOIN report_quarters b ON b.q_start = q.q_start - INTERVAL 12 MONTHS
),
open_shops AS (
    SELECT c.*, h.shop_id
    FROM compared c
    JOIN history h ON h.status = 'open' AND h.valid_from <= c.q_start AND h.valid_to >= c.q_start + INTERVAL 3 MONTHS - INTERVAL 1 DAY
    JOIN history b ON b.shop_id = h.shop_id AND b.status = 'open' AND b.valid_from <= c.before_start
        AND b.valid_to >= c.before_start + INTERVAL 3 MONTHS - INTERVAL 1 DAY
),
paid AS (
    SELECT DISTINCT txn_id, shop_id, CAST(txn_ts AS DATE) AS day, amount, upper(trim(currency)) AS currency
    FROM shop_transactions WHERE shop_id IS NOT NULL AND amount IS NOT NULL
),
sums AS (
    SELECT o.quarter, o.q_start, p.currency,
           coalesce(sum(p.amount) FILTER (p.day >= o.q_start), 0) AS amount,
           coalesce(sum(p.amount) FILTER (p.day < o.q_start), 0) AS before
    FROM open_shops o
    JOIN paid p ON p.shop_id = o.shop_id
        AND (p.day >= o.q_start AND p.day < o.q_start + INTERVAL 3 MONTHS
             OR p.day >= o.before_start AND p.day < o.before_start + INTERVAL 3 MONTHS)
    GROUP BY ALL
)
SELECT quarter, q_start, currency,
       (SELECT count(*) FROM open_shops o WHERE o.q_start = s.q_start) AS n_shops,
       CAST(amount AS DECIMAL(22, 2)) AS amount, CAST(before AS DECIMAL(22, 2)) AS amount_year_before,
       CAST(amount AS DOUBLE) / nullif(CAST(before AS DOUBLE), 0) - 1 AS growth
FROM sums s
