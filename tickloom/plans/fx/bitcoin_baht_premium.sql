-- Each poll's implied baht rate over the published one, by day.
WITH entries AS (
    SELECT base, timestamp, create_at_bi, unnest(rates, recursive := true) FROM fx_snapshots
),
rates AS (
    SELECT * FROM entries
    WHERE base IS NOT NULL AND timestamp IS NOT NULL AND currency IS NOT NULL AND rate > 0
),
published AS (
    SELECT currency, to_timestamp(timestamp) AS published_at, last(rate ORDER BY create_at_bi, rate) AS rate
    FROM rates WHERE base = 'USD' GROUP BY ALL
),
ratios AS (
    SELECT exchange, create_at_bi, thb / usd / rate AS ratio
    FROM raw_bitcoin ASOF JOIN (FROM published WHERE currency = 'THB') ON create_at_bi >= published_at
    WHERE exchange IS NOT NULL AND usd > 0 AND thb > 0
)
SELECT exchange, timezone('Asia/Bangkok', create_at_bi)::DATE AS price_date, count(*) AS poll_count,
    avg(ratio) AS mean_ratio, min(ratio) AS min_ratio, max(ratio) AS max_ratio
FROM ratios
GROUP BY ALL
