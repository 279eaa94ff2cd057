-- From each alert, the next poll that is two percent away.
WITH RECURSIVE polls AS MATERIALIZED (
    SELECT exchange, create_at_bi AS polled_at, max(usd) AS price
    FROM raw_bitcoin WHERE exchange IS NOT NULL AND usd > 0 GROUP BY ALL
),
alerts AS (
    SELECT exchange, 0::BIGINT AS alert_number, min(polled_at) AS alerted_at, arg_min(price, polled_at) AS price,
        NULL::DOUBLE AS reference_price
    FROM polls GROUP BY exchange
    UNION ALL
    SELECT a.exchange, a.alert_number + 1, min(p.polled_at), arg_min(p.price, p.polled_at), a.price
    FROM alerts a JOIN polls p ON p.exchange = a.exchange AND p.polled_at > a.alerted_at
    WHERE p.price / a.price >= 1.02 OR p.price / a.price <= 0.98
    GROUP BY a.exchange, a.alert_number, a.price
)
SELECT *, if(price > reference_price, 'up', 'down') AS direction FROM alerts WHERE alert_number > 0
