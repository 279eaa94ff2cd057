-- Saved and announced file names side by side.
WITH saves AS (
    SELECT strftime(timezone('UTC', create_at_bi), 'exchange_rate_%Y-%m-%d_%H:%M:%S.parquet') AS file_name,
        count(*) AS n
    FROM fx_snapshots GROUP BY ALL
),
notices AS (
    SELECT file_name, count(DISTINCT event_id) AS n, min(emitted_at) AS first_emitted_at
    FROM feed_events WHERE feed = 'exchange_rate' AND file_name IS NOT NULL GROUP BY ALL
)
SELECT file_name, coalesce(saves.n, 0) AS save_count, coalesce(notices.n, 0) AS notice_count, first_emitted_at,
    CASE WHEN saves.n IS NULL THEN 'missing' WHEN notices.n IS NULL THEN 'unannounced' ELSE 'matched' END AS status
FROM saves FULL JOIN notices USING (file_name)
