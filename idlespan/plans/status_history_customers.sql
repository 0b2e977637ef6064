-- Customer history from distinct order days.
WITH days AS (
    SELECT DISTINCT o_custkey AS entity_id, CAST(o_orderdate AS DATE) AS day FROM orders
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
),
stepped AS (
    SELECT entity_id, day, lag(day) OVER (PARTITION BY entity_id ORDER BY day) AS prev_day
    FROM days
),
numbered AS (
    SELECT entity_id, day, prev_day,
           sum(CASE WHEN day - prev_day >= 30 THEN 1 ELSE 0 END)
               OVER (PARTITION BY entity_id ORDER BY day) AS n_gaps
    FROM stepped
),
open_periods AS (
    SELECT entity_id, n_gaps, min(day) AS first_day, max(day) AS last_day,
           max(n_gaps) OVER (PARTITION BY entity_id) AS last_n_gaps
    FROM numbered
    GROUP BY entity_id, n_gaps
),
history AS (
    SELECT entity_id, 'open' AS status, first_day AS valid_from,
           CASE WHEN n_gaps = last_n_gaps THEN DATE '9999-12-31' ELSE last_day END AS valid_to
    FROM open_periods
    UNION ALL
    SELECT entity_id, 'closed', prev_day + 1, day - 1
    FROM numbered
    WHERE day - prev_day >= 30
)
SELECT entity_id, status, valid_from, valid_to FROM history
