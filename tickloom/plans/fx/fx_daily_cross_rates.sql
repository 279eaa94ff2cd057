-- The ratio of every two closes of a day.
WITH entries AS (
    SELECT base, timestamp, create_at_bi, unnest(rates, recursive := true) FROM fx_snapshots
),
rates AS (
    SELECT * FROM entries
    WHERE base IS NOT NULL AND timestamp IS NOT NULL AND currency IS NOT NULL AND rate > 0
),
closes AS (
    SELECT timezone('UTC', to_timestamp(timestamp))::DATE AS rate_date, currency,
        last(rate ORDER BY timestamp, create_at_bi, rate) AS close
    FROM rates WHERE base = 'USD' GROUP BY ALL
)
SELECT rate_date, f.currency AS from_currency, t.currency AS to_currency, t.close / f.close AS rate
FROM closes f JOIN closes t USING (rate_date)
WHERE f.currency <> t.currency
