-- The latest bar at or before each anchor.
WITH bars AS (
    SELECT symbol, date_trunc('hour', timezone('Asia/Bangkok', to_timestamp(timestamp))) AS hr, max(price) AS price
    FROM raw_gold WHERE symbol IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
)
SELECT anchor_id, a.symbol, anchor_at, price, hr AS price_timestamp
FROM price_anchors a
LEFT JOIN bars b ON a.symbol = b.symbol AND hr <= timezone('Asia/Bangkok', anchor_at)
QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY hr DESC) = 1
