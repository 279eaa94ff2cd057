-- The newest quote that was quoted and loaded by each anchor.
WITH quotes AS (
    SELECT symbol, to_timestamp(timestamp) AS quoted_at, create_at_bi, price FROM raw_gold WHERE price > 0
),
best AS (
    SELECT anchor_id, max(struct_pack(quoted_at, create_at_bi, price)) AS quote
    FROM price_anchors JOIN quotes USING (symbol)
    WHERE quoted_at <= anchor_at AND create_at_bi <= anchor_at
    GROUP BY anchor_id
)
SELECT anchor_id, quote.price, quote.quoted_at, quote.create_at_bi
FROM price_anchors LEFT JOIN best USING (anchor_id)
