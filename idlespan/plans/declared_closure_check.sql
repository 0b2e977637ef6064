-- Shops with a declared closure: their status on that day and whether they traded after it.
WITH days AS (
    SELECT DISTINCT shop_id, trans_date AS day
    FROM shop_daily
    WHERE shop_id IS NOT NULL AND trans_date IS NOT NULL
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
last_days AS (
    SELECT shop_id, max(day) AS last_trading_day FROM days GROUP BY shop_id
)
SELECT s.shop_id, s.declared_closed_on, h.status AS status_on_declared_day, l.last_trading_day,
       coalesce(l.last_trading_day > s.declared_closed_on, false) AS trades_after_declared
FROM shops s
LEFT JOIN history h ON h.shop_id = s.shop_id AND s.declared_closed_on BETWEEN h.valid_from AND h.valid_to
LEFT JOIN last_days l ON l.shop_id = s.shop_id
WHERE s.declared_closed_on IS NOT NULL
