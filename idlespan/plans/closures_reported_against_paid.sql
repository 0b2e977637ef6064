-- Closures from reports and from payments, every pair of one shop compared.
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
paid_days AS (
    SELECT DISTINCT shop_id, CAST(txn_ts AS DATE) AS day FROM shop_transactions
    WHERE shop_id IS NOT NULL AND txn_ts >= TIMESTAMP '2000-01-01 00:00:00'
),
paid_stepped AS (
    SELECT shop_id, day, lag(day) OVER (PARTITION BY shop_id ORDER BY day) AS prev_day
    FROM paid_days
),
paid_numbered AS (
    SELECT shop_id, day, prev_day,
           sum(CASE WHEN day - prev_day >= 30 THEN 1 ELSE 0 END)
               OVER (PARTITION BY shop_id ORDER BY day) AS n_gaps
    FROM paid_stepped
),
paid_open_periods AS (
    SELECT shop_id, n_gaps, min(day) AS first_day, max(day) AS last_day,
           max(n_gaps) OVER (PARTITION BY shop_id) AS last_n_gaps
    FROM paid_numbered
    GROUP BY shop_id, n_gaps
),
paid_history AS (
    SELECT shop_id, 'open' AS status, first_day AS valid_from,
           CASE WHEN n_gaps = last_n_gaps THEN DATE '9999-12-31' ELSE last_day END AS valid_to
    FROM paid_open_periods
    UNION ALL
    SELECT shop_id, 'closed', prev_day + 1, day - 1
    FROM paid_numbered
    WHERE day - prev_day >= 30
),
reported AS (
    SELECT shop_id, valid_from AS reported_from, valid_to AS reported_to FROM history WHERE status = 'closed'
),
paid AS (
    SELECT shop_id, valid_from AS paid_from, valid_to AS paid_to FROM paid_history WHERE status = 'closed'
)
SELECT coalesce(r.shop_id, p.shop_id) AS shop_id, reported_from, reported_to, paid_from, paid_to,
       CAST(coalesce(least(reported_to, paid_to) - greatest(reported_from, paid_from) + 1, 0) AS BIGINT)
           * CASE WHEN reported_from IS NULL OR paid_from IS NULL THEN 0 ELSE 1 END AS common_days
FROM reported r FULL JOIN paid p ON p.shop_id = r.shop_id AND paid_from <= reported_to AND reported_from <= paid_to
