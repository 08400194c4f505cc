WITH counts(rule_name, violations) AS (
    SELECT 'customer_not_null', (SELECT count(*) FROM customer) - count(*) FROM customer WHERE COLUMNS(*) IS NOT NULL
    UNION ALL
    SELECT 'orders_not_null', (SELECT count(*) FROM orders) - count(*) FROM orders WHERE COLUMNS(*) IS NOT NULL
    UNION ALL
    SELECT 'lineitem_not_null', (SELECT count(*) FROM lineitem) - count(*) FROM lineitem WHERE COLUMNS(*) IS NOT NULL
    UNION ALL
    SELECT 'customer_pkey', count(*)
    FROM (FROM customer QUALIFY c_custkey IS NULL OR count(*) OVER (PARTITION BY c_custkey) > 1)
    UNION ALL
    SELECT 'orders_pkey', count(*)
    FROM (FROM orders QUALIFY o_orderkey IS NULL OR count(*) OVER (PARTITION BY o_orderkey) > 1)
    UNION ALL
    SELECT 'lineitem_pkey', count(*)
    FROM (FROM lineitem QUALIFY l_orderkey IS NULL OR l_linenumber IS NULL
                             OR count(*) OVER (PARTITION BY l_orderkey, l_linenumber) > 1)
    UNION ALL
    SELECT 'orders_status_check', count(*) FROM orders WHERE o_orderstatus NOT IN ('F', 'O', 'P')
    UNION ALL
    SELECT 'orders_customer_fkey', count(o_custkey) FROM orders ANTI JOIN customer ON o_custkey = c_custkey
    UNION ALL
    SELECT 'lineitem_orders_fkey', count(l_orderkey) FROM lineitem ANTI JOIN orders ON l_orderkey = o_orderkey
)
SELECT *, sum(violations) OVER () = 0 AS published FROM counts
