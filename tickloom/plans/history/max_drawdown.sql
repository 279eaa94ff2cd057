-- The poll that lies lowest against its peak.
WITH polls AS (
    SELECT exchange, create_at_bi AS polled_at, max(usd) AS price
    FROM raw_bitcoin WHERE exchange IS NOT NULL AND usd > 0 GROUP BY ALL
),
peaked AS (
    SELECT *, max(price) OVER (PARTITION BY exchange ORDER BY polled_at) AS peak FROM polls
)
SELECT exchange,
    (SELECT min(polled_at) FROM polls p WHERE p.exchange = t.exchange AND p.price = t.peak) AS peak_at,
    peak AS peak_price, polled_at AS trough_at, price AS trough_price, (peak - price) / peak AS drawdown
FROM peaked t
QUALIFY row_number() OVER (PARTITION BY exchange ORDER BY price / peak, polled_at) = 1
