-- Candles of every grain, each straight from the ticks.
SELECT exchange, grain, date_trunc(grain, timezone('Asia/Bangkok', create_at_bi))::TIMESTAMP AS period_start,
    first(usd ORDER BY create_at_bi, usd) AS open_price, max(usd) AS high_price, min(usd) AS low_price,
    last(usd ORDER BY create_at_bi, usd) AS close_price, count(*) AS tick_count
FROM raw_bitcoin, unnest(['hour', 'day', 'week', 'month']) g(grain)
WHERE exchange IS NOT NULL AND usd > 0
GROUP BY ALL
