-- Distinct payments per shop and wall-clock day, clock errors before 2000 left out.
SELECT shop_id, CAST(txn_ts AS DATE) AS trans_date, count(DISTINCT txn_id) AS n_trans
FROM shop_transactions
WHERE shop_id IS NOT NULL AND txn_ts >= TIMESTAMP '2000-01-01 00:00:00'
GROUP BY shop_id, CAST(txn_ts AS DATE)
