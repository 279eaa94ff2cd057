-- Each hour's prices, clipped at three deviations until nothing drops.
WITH RECURSIVE passes AS (
    SELECT date_trunc('hour', timezone('Asia/Bangkok', create_at_bi)) AS hr, count(*) AS poll_count,
        list(usd) AS prices, 0 AS n
    FROM raw_bitcoin WHERE usd > 0 GROUP BY hr
    UNION ALL
    SELECT hr, poll_count, list_filter(prices, lambda price: abs(price - mean) <= 3 * spread) AS kept, n + 1
    FROM (SELECT *, list_avg(prices) AS mean, list_stddev_samp(prices) AS spread FROM passes)
    WHERE list_min(prices) < list_max(prices) AND len(kept) < len(prices)
)
SELECT hr AS rounded_timestamp, poll_count, len(prices) AS kept_count, list_avg(prices) AS consensus_price,
    n AS round_count
FROM passes
QUALIFY n = max(n) OVER (PARTITION BY hr)
