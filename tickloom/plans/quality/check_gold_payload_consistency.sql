-- Gold payloads that contradict themselves, once for each rule they break.
SELECT symbol, try(to_timestamp(timestamp)) AS quoted_at, create_at_bi, price, check_name, 'warn' AS severity
FROM raw_gold, LATERAL (VALUES
    ('symbol_matches_codes', symbol <> exchange || ':' || metal || currency),
    ('change_matches_close', abs(price - prev_close_price - ch) > 0.001 * abs(price) + 0.01),
    ('gram_matches_ounce', abs(price_gram_24k * 31.1034768 - price) > 0.001 * abs(price) + 0.01),
    ('quoted_on_its_day', timestamp < open_time OR timestamp >= open_time + 86400),
    ('timestamp_in_range', timestamp NOT BETWEEN -9223372036854 AND 9223372036854)) rules(check_name, fails)
WHERE fails
