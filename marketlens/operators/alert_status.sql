-- One-row verdict of the late-delivery check at threshold 10.0.
WITH k5 AS (
    WITH rows_ AS (
        SELECT CAST(year(CAST(purchase_timestamp AS DATE)) AS VARCHAR) || '-' ||
               lpad(CAST((dayofyear(CAST(purchase_timestamp AS DATE)) - isodow(CAST(purchase_timestamp AS DATE)) + 10) // 7 AS VARCHAR), 2, '0')
                   AS week,
               delivered_customer_at > estimated_delivery AS late
        FROM shop_orders
        WHERE lower(order_status) = 'delivered' AND delivered_customer_at IS NOT NULL
    ),
    agg AS (
        SELECT week, count(*) AS total_orders, count(*) FILTER (WHERE late) AS late_orders
        FROM rows_
        GROUP BY week
    )
    SELECT week, total_orders, late_orders,
           ((2 * late_orders * 1000 + total_orders) // (2 * total_orders)) / 10.0 AS late_pct
    FROM agg
    WHERE total_orders >= 10
    ORDER BY week NULLS FIRST
),
c AS (SELECT count(*) FILTER (WHERE late_pct > 10.0) AS breach_count FROM k5)
SELECT CAST(breach_count AS BIGINT) AS breach_count,
       CASE WHEN breach_count > 0 THEN 'breach' ELSE 'all_clear' END AS status
FROM c
