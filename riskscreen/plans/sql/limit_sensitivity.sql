-- Expected rows of limit_sensitivity, stated in SQL.
SELECT CAST(g.tx_limit AS BIGINT) AS tx_limit,
    CAST(count(*) FILTER (WHERE NOT (coalesce(f.is_sanctioned, false) OR NOT f.is_verified OR f.age < 18 OR f.transaction_amount > g.tx_limit)) AS BIGINT) AS approved,
    CAST(count(*) FILTER (WHERE coalesce(f.is_sanctioned, false) OR NOT f.is_verified OR f.age < 18 OR f.transaction_amount > g.tx_limit) AS BIGINT) AS blocked,
    CAST(count(*) FILTER (WHERE NOT (coalesce(f.is_sanctioned, false) OR NOT f.is_verified OR f.age < 18) AND f.transaction_amount > g.tx_limit) AS BIGINT) AS blocked_by_limit
FROM (SELECT CAST(generate_series AS DOUBLE) AS tx_limit FROM generate_series(1000, 200000, 1000)) g
CROSS JOIN flagged f
GROUP BY g.tx_limit
