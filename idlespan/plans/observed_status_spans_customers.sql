-- Customer order days labelled closed after a 30-day gap; one row per run of a label.
WITH days AS (
    SELECT DISTINCT o_custkey AS entity_id, CAST(o_orderdate AS DATE) AS day FROM orders
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
),
labelled AS (
    SELECT entity_id, day,
           CASE WHEN day - lag(day) OVER (PARTITION BY entity_id ORDER BY day) >= 30
                THEN 'closed' ELSE 'open' END AS status
    FROM days
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY day)
              - row_number() OVER (PARTITION BY entity_id, status ORDER BY day) AS island
    FROM labelled
),
spans AS (
    SELECT entity_id, status, min(day) AS valid_from, max(day) AS last_day FROM runs
    GROUP BY entity_id, status, island
)
SELECT entity_id, status, valid_from,
       CASE WHEN valid_from = max(valid_from) OVER (PARTITION BY entity_id) THEN DATE '9999-12-31'
            ELSE last_day END AS valid_to
FROM spans
