-- One character for each day of the years in which a shop traded.
WITH days AS (
    SELECT DISTINCT shop_id, trans_date AS day FROM shop_daily WHERE shop_id IS NOT NULL AND trans_date IS NOT NULL
),
years AS (
    SELECT DISTINCT shop_id, CAST(year(day) AS INTEGER) AS year FROM days
),
calendar_days AS (
    SELECT shop_id, year, CAST(unnest(generate_series(make_date(year, 1, 1), make_date(year, 12, 31), INTERVAL 1 DAY)) AS DATE) AS day
    FROM years
)
SELECT c.shop_id, c.year, count(d.day) AS n_days,
       string_agg(CASE WHEN d.day IS NULL THEN '0' ELSE '1' END, '' ORDER BY c.day) AS calendar
FROM calendar_days c LEFT JOIN days d ON d.shop_id = c.shop_id AND d.day = c.day
GROUP BY c.shop_id, c.year
