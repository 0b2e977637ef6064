-- Idle days between consecutive distinct trading days at least 30 days apart.
WITH days AS (
    SELECT DISTINCT shop_id, trans_date AS day
    FROM shop_daily
    WHERE shop_id IS NOT NULL AND trans_date IS NOT NULL
),
stepped AS (
    SELECT shop_id, day, lag(day) OVER (PARTITION BY shop_id ORDER BY day) AS prev_day
    FROM days
)
SELECT shop_id, prev_day + 1 AS inactive_from, day - 1 AS inactive_to
FROM stepped
WHERE day - prev_day >= 30
