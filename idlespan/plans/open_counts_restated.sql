-- Open shops on each quarter start: from the rows reported by the quarter's end, and from all rows.
WITH known AS (
    SELECT q.quarter, q.q_start, v.version, d.shop_id, d.trans_date AS day
    FROM report_quarters q
    CROSS JOIN (VALUES ('then'), ('now')) v(version)
    JOIN shop_daily d ON d.shop_id IS NOT NULL AND d.trans_date IS NOT NULL
        AND (v.version = 'now' OR d.reported_at < CAST(q.q_start + INTERVAL 3 MONTHS AS TIMESTAMPTZ))
    GROUP BY ALL
),
stepped AS (
    SELECT *, lead(day) OVER (PARTITION BY q_start, version, shop_id ORDER BY day) AS next_day FROM known
),
open_shops AS (
    SELECT q_start, shop_id, bool_or(version = 'then') AS was_open, bool_or(version = 'now') AS is_open
    FROM stepped
    WHERE day = q_start OR (day < q_start AND (next_day IS NULL OR (next_day > q_start AND next_day - day < 30)))
    GROUP BY q_start, shop_id
)
SELECT q.quarter, q.q_start, count_if(was_open) AS n_published, count_if(is_open) AS n_now,
       count_if(is_open AND NOT was_open) AS n_added, count_if(was_open AND NOT is_open) AS n_removed
FROM report_quarters q LEFT JOIN open_shops o ON o.q_start = q.q_start
GROUP BY q.quarter, q.q_start
