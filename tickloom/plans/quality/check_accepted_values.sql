-- Metals other than gold. The tick types are constants and cannot fail.
SELECT 'metal' AS column_name, metal AS bad_value, count(*) AS row_count
FROM raw_gold WHERE metal <> 'XAU' GROUP BY metal
