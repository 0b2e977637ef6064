-- Runs of equal status numbered from 0 in each shop's distinct timeline; the latest run flagged.
WITH days AS (
    SELECT DISTINCT shop_id, trans_date AS day
    FROM shop_daily
    WHERE shop_id IS NOT NULL AND trans_date IS NOT NULL
),
stepped AS (
    SELECT shop_id, day, lag(day) OVER (PARTITION BY shop_id ORDER BY day) AS prev_day
    FROM days
),
timeline AS (
    SELECT shop_id, day AS activity_date, 'open' AS status FROM days
    UNION ALL
    SELECT shop_id, prev_day + 1, 'closed' FROM stepped WHERE day - prev_day >= 30
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY activity_date)
              - row_number() OVER (PARTITION BY shop_id, status ORDER BY activity_date) AS island
    FROM timeline
),
island_starts AS (
    SELECT *, min(activity_date) OVER (PARTITION BY shop_id, status, island) AS island_start
    FROM islands
)
SELECT shop_id, activity_date, status,
       CAST(dense_rank() OVER (PARTITION BY shop_id ORDER BY island_start) - 1 AS BIGINT) AS run_id,
       island_start = max(island_start) OVER (PARTITION BY shop_id) AS is_last_run
FROM island_starts
