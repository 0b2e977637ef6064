-- Closures of at least 30 days between trading days, per shop format and band of idle days.
WITH days AS (
    SELECT DISTINCT shop_id, trans_date AS day
    FROM shop_daily
    WHERE shop_id IS NOT NULL AND trans_date IS NOT NULL
),
stepped AS (
    SELECT shop_id, day, lag(day) OVER (PARTITION BY shop_id ORDER BY day) AS prev_day
    FROM days
),
closures AS (
    SELECT shop_id, day - prev_day - 1 AS idle_days
    FROM stepped
    WHERE day - prev_day >= 30
)
SELECT s.shop_format,
       CASE WHEN c.idle_days >= 90 THEN '90+' WHEN c.idle_days >= 60 THEN '60-89' ELSE '29-59' END AS idle_band,
       count(*) AS n_closures,
       count(DISTINCT c.shop_id) AS n_shops
FROM closures c
LEFT JOIN shops s ON s.shop_id = c.shop_id
GROUP BY 1, 2
