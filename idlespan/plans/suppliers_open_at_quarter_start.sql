-- Open suppliers on every quarter start the shipment log spans.
WITH days AS (
    SELECT DISTINCT l_suppkey AS entity_id, CAST(l_shipdate AS DATE) AS day FROM lineitem
    WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL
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
),
quarters AS (
    SELECT CAST(unnest(generate_series(date_trunc('quarter', min(day)), date_trunc('quarter', max(day)),
                                       INTERVAL 3 MONTH)) AS DATE) AS q_start
    FROM days
)
SELECT q.q_start, count(*) AS n_entities
FROM quarters q JOIN history h ON q.q_start BETWEEN h.valid_from AND h.valid_to
WHERE h.status = 'open'
GROUP BY q.q_start
