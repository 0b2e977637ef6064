-- Shop history as of 2022-12-31: a final silence of at least 30 days closes the shop for good.
WITH days AS (
    SELECT DISTINCT shop_id, trans_date AS day
    FROM shop_daily
    WHERE shop_id IS NOT NULL AND trans_date IS NOT NULL AND trans_date <= DATE '2022-12-31'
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
)
SELECT shop_id, 'open' AS status, first_day AS valid_from,
       CASE WHEN n_gaps < last_n_gaps THEN last_day
            WHEN DATE '2022-12-31' - last_day >= 30 THEN last_day
            ELSE DATE '9999-12-31' END AS valid_to
FROM open_periods
UNION ALL
SELECT shop_id, 'closed', prev_day + 1, day - 1
FROM numbered
WHERE day - prev_day >= 30
UNION ALL
SELECT shop_id, 'closed', last_day + 1, DATE '9999-12-31'
FROM open_periods
WHERE n_gaps = last_n_gaps AND DATE '2022-12-31' - last_day >= 30
