-- Closures and the idle days they cover, per shop with a trading day.
WITH days AS (
    SELECT DISTINCT shop_id, trans_date AS day
    FROM shop_daily
    WHERE shop_id IS NOT NULL AND trans_date IS NOT NULL
),
stepped AS (
    SELECT shop_id, day, lag(day) OVER (PARTITION BY shop_id ORDER BY day) AS prev_day
    FROM days
)
SELECT shop_id,
       CAST(sum(CASE WHEN day - prev_day >= 30 THEN 1 ELSE 0 END) AS BIGINT) AS n_closures,
       CAST(sum(CASE WHEN day - prev_day >= 30 THEN day - prev_day - 1 ELSE 0 END) AS BIGINT) AS closed_days
FROM stepped
GROUP BY shop_id
