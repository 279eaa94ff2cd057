-- A full rebuild of the bars beside the bars of the earlier loads.
WITH bars AS (
    SELECT symbol, date_trunc('hour', timezone('Asia/Bangkok', to_timestamp(timestamp))) AS rounded_timestamp,
        max(price) AS price, max(price) FILTER (is_old) AS old_price, bool_or(is_old) AS existed
    FROM (SELECT *, create_at_bi < TIMESTAMPTZ '2024-03-04 18:00:00+00' AS is_old FROM raw_gold)
    WHERE symbol IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (existed),
    CASE WHEN NOT existed THEN 'inserted' WHEN price IS DISTINCT FROM old_price THEN 'raised'
        ELSE 'unchanged' END AS action
FROM bars
