-- Product-limit estimate of how long shops stay open, by format.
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
),
ends AS (
    SELECT shop_id, first_day, last_day, n_gaps < last_n_gaps OR DATE '2022-12-31' - last_day >= 30 AS ended FROM open_periods
),
lengths AS (
    SELECT shop_format, ended, CASE WHEN ended THEN last_day ELSE DATE '2022-12-31' END - first_day + 1 AS n_days
    FROM ends LEFT JOIN shops USING (shop_id)
),
steps AS (
    SELECT a.shop_format, a.n_days, a.n_ended,
           (SELECT count(*) FROM lengths b WHERE b.shop_format IS NOT DISTINCT FROM a.shop_format AND b.n_days >= a.n_days) AS n_at_risk
    FROM (SELECT shop_format, n_days, count(*) AS n_ended FROM lengths WHERE ended GROUP BY shop_format, n_days) a
)
SELECT s.shop_format, CAST(s.n_days AS INTEGER) AS n_days, s.n_at_risk, s.n_ended,
       (SELECT product(1 - t.n_ended / t.n_at_risk) FROM steps t
        WHERE t.shop_format IS NOT DISTINCT FROM s.shop_format AND t.n_days <= s.n_days) AS share_open
FROM steps s
