-- The age of each raw table's newest load.
WITH newest AS (
    SELECT 'bitcoin' AS source, max(create_at_bi) AS max_loaded_at FROM raw_bitcoin
    UNION ALL SELECT 'gold', max(create_at_bi) FROM raw_gold
)
SELECT *, (epoch_us(TIMESTAMPTZ '2024-03-05 09:10:00+00') - epoch_us(max_loaded_at)) / 1e6 AS age_seconds,
    if(age_seconds <= 7200, 'pass', 'warn') AS status
FROM newest
