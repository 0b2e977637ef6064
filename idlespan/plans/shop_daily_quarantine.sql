-- Franchise lines that cannot feed the activity log, with the first reason that applies.
WITH lines AS (
    SELECT source_file, line_no,
           regexp_replace(shop_id_raw, '^\s+|\s+$', '', 'g') AS id_text,
           regexp_replace(date_raw, '^\s+|\s+$', '', 'g') AS date_text,
           regexp_replace(n_trans_raw, '^\s+|\s+$', '', 'g') AS count_text
    FROM shop_daily_feed
),
parsed AS (
    SELECT source_file, line_no, id_text,
           CASE WHEN regexp_full_match(id_text, '[0-9]+') THEN try_cast(id_text AS BIGINT) END AS shop_id,
           CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?')
                THEN try_cast(substr(date_text, 1, 10) AS DATE) END AS trans_date,
           CASE WHEN regexp_full_match(count_text, '-?[0-9]+') THEN try_cast(count_text AS BIGINT) END AS n_trans
    FROM lines
),
classified AS (
    SELECT *, CASE WHEN upper(id_text) = 'SHOP_ID' THEN 'header'
                   WHEN shop_id IS NULL THEN 'bad_shop_id'
                   WHEN trans_date IS NULL THEN 'bad_date' END AS reason
    FROM parsed
)
SELECT source_file, line_no, reason FROM classified WHERE reason IS NOT NULL
