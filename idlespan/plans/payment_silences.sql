-- Usual and longest time between payments of a shop that follow each other.
WITH payments AS (
    SELECT DISTINCT txn_id, shop_id, txn_ts FROM shop_transactions
    WHERE shop_id IS NOT NULL AND txn_ts >= TIMESTAMP '2000-01-01 00:00:00'
),
silences AS (
    SELECT shop_id, since, epoch_us(txn_ts) - epoch_us(since) AS length
    FROM (SELECT shop_id, txn_ts, lag(txn_ts) OVER (PARTITION BY shop_id ORDER BY txn_ts) AS since FROM payments)
    WHERE since IS NOT NULL
)
SELECT shop_id, count(*) + 1 AS n_payments, median(length) / 3600000000 AS usual_hours, max(length) / 3600000000 AS longest_hours,
       (SELECT min(since) FROM silences l WHERE l.shop_id = s.shop_id AND l.length = max(s.length)) AS longest_from
FROM silences s
GROUP BY shop_id
