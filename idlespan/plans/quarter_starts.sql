-- Quarter starts from the quarter of the first trading day to that of the last.
WITH bounds AS (
    SELECT date_trunc('quarter', min(trans_date)) AS first_q, date_trunc('quarter', max(trans_date)) AS last_q
    FROM shop_daily
),
starts AS (
    SELECT CAST(unnest(generate_series(first_q, last_q, INTERVAL 3 MONTH)) AS DATE) AS q_start
    FROM bounds
    WHERE first_q IS NOT NULL
)
SELECT 'Q' || quarter(q_start) || ' ' || year(q_start) AS quarter, q_start FROM starts
