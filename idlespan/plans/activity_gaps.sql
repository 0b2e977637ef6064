-- Each activity row with the previous activity date of its shop; repeats give a gap of 0.
SELECT shop_id, activity_date, prev_date, CAST(activity_date - prev_date AS INTEGER) AS gap_days
FROM (
    SELECT shop_id, trans_date AS activity_date,
           lag(trans_date) OVER (PARTITION BY shop_id ORDER BY trans_date) AS prev_date
    FROM shop_daily
    WHERE shop_id IS NOT NULL AND trans_date IS NOT NULL
)
