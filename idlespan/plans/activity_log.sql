-- Typed shop and trading-day pairs; repeated rows kept.
SELECT shop_id, trans_date AS activity_date
FROM shop_daily
WHERE shop_id IS NOT NULL AND trans_date IS NOT NULL
