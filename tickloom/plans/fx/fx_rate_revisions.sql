-- Publications with more than one distinct rate.
WITH entries AS (
    SELECT base, timestamp, create_at_bi, unnest(rates, recursive := true) FROM fx_snapshots
),
rates AS (
    SELECT *, min(create_at_bi) OVER (PARTITION BY base, currency, timestamp, rate) AS introduced_at
    FROM entries
    WHERE base IS NOT NULL AND timestamp IS NOT NULL AND currency IS NOT NULL AND rate > 0
)
SELECT base, currency, to_timestamp(timestamp) AS published_at, count(DISTINCT rate) AS version_count,
    first(rate ORDER BY create_at_bi, rate) AS first_rate, last(rate ORDER BY create_at_bi, rate) AS final_rate,
    max(introduced_at) AS last_revised_at, (final_rate - first_rate) / first_rate * 100 AS change_percent
FROM rates
GROUP BY base, currency, timestamp
HAVING version_count > 1
