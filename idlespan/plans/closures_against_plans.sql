-- Closures and the days on which at least one plan covers them, looked up day by day.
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
closures AS (
    SELECT shop_id, valid_from AS closed_from, valid_to AS closed_to FROM history WHERE status = 'closed'
),
parts AS (
    SELECT c.shop_id, c.closed_from, p.plan_id, greatest(p.planned_from, c.closed_from) AS first_day,
           least(coalesce(p.planned_to, c.closed_to), c.closed_to) AS last_day
    FROM closures c JOIN shop_closure_plans p ON p.shop_id = c.shop_id
    WHERE p.planned_from <= c.closed_to
      AND CASE WHEN p.planned_to IS NULL THEN p.planned_from >= c.closed_from
               ELSE p.planned_to >= c.closed_from AND p.planned_to >= p.planned_from END
),
days_planned AS (
    SELECT DISTINCT shop_id, closed_from, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS day FROM parts
)
SELECT c.shop_id, c.closed_from, c.closed_to, CAST(c.closed_to - c.closed_from + 1 AS BIGINT) AS n_days,
       (SELECT count(*) FROM parts p WHERE p.shop_id = c.shop_id AND p.closed_from = c.closed_from) AS n_plans,
       (SELECT count(*) FROM days_planned d WHERE d.shop_id = c.shop_id AND d.closed_from = c.closed_from) AS n_planned_days
FROM closures c
