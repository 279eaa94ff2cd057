-- The newest rate of each pair.
WITH entries AS (
    SELECT base, timestamp, create_at_bi, unnest(rates, recursive := true) FROM fx_snapshots
),
rates AS (
    SELECT * FROM entries
    WHERE base IS NOT NULL AND timestamp IS NOT NULL AND currency IS NOT NULL AND rate > 0
)
SELECT base, currency, rate, to_timestamp(timestamp) AS published_at, create_at_bi
FROM rates
QUALIFY row_number() OVER (PARTITION BY base, currency ORDER BY timestamp DESC, create_at_bi DESC, rate DESC) = 1
