-- Trading days labelled closed after a gap of at least 30 days, else open; one row per run of a label.
WITH days AS (
    SELECT DISTINCT shop_id, trans_date AS day
    FROM shop_daily
    WHERE shop_id IS NOT NULL AND trans_date IS NOT NULL
),
labelled AS (
    SELECT shop_id, day,
           CASE WHEN day - lag(day) OVER (PARTITION BY shop_id ORDER BY day) >= 30
                THEN 'closed' ELSE 'open' END AS status
    FROM days
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY day)
              - row_number() OVER (PARTITION BY shop_id, status ORDER BY day) AS island
    FROM labelled
),
spans AS (
    SELECT shop_id, status, min(day) AS valid_from, max(day) AS last_day FROM runs
    GROUP BY shop_id, status, island
)
SELECT shop_id, status, valid_from,
       CASE WHEN valid_from = max(valid_from) OVER (PARTITION BY shop_id) THEN DATE '9999-12-31'
            ELSE last_day END AS valid_to
FROM spans
