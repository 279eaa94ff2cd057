-- Failures per source, load date and check.
WITH verdicts AS (
    SELECT 'bitcoin' AS source, create_at_bi, c.* FROM raw_bitcoin, LATERAL (VALUES
        ('price_not_null', 'error', usd IS NULL),
        ('timestamp_not_null', 'error', create_at_bi IS NULL)) c(check_name, severity, fails)
    UNION ALL
    SELECT 'gold', create_at_bi, c.* FROM raw_gold, LATERAL (VALUES
        ('price_not_null', 'error', price IS NULL),
        ('timestamp_not_null', 'error', timestamp IS NULL),
        ('non_negative', 'error', price < 0),
        ('bid_within_ask', 'warn', bid > ask),
        ('price_within_range', 'warn', price < low_price OR price > high_price)) c(check_name, severity, fails)
)
SELECT source, timezone('UTC', create_at_bi)::DATE AS load_date, check_name, count(*) AS row_count,
    count(*) FILTER (fails) AS failure_count, if(failure_count = 0, 'pass', severity) AS status
FROM verdicts
GROUP BY source, load_date, check_name, severity
