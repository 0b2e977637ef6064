-- One row per shop and day: open trading days and closed first idle days.
WITH days AS (
    SELECT DISTINCT shop_id, trans_date AS day
    FROM shop_daily
    WHERE shop_id IS NOT NULL AND trans_date IS NOT NULL
),
stepped AS (
    SELECT shop_id, day, lag(day) OVER (PARTITION BY shop_id ORDER BY day) AS prev_day
    FROM days
)
SELECT shop_id, day AS activity_date, 'open' AS status FROM days
UNION ALL
SELECT shop_id, prev_day + 1, 'closed' FROM stepped WHERE day - prev_day >= 30
