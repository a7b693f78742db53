-- Monthly revenue of delivered orders: one row per purchase month.
WITH pairs AS (
    SELECT strftime(o.purchase_timestamp, '%Y-%m') AS month, o.order_id, p.payment_value
    FROM shop_orders o
    JOIN payments p ON o.order_id = p.order_id
    WHERE lower(o.order_status) = 'delivered'
),
agg AS (
    SELECT month,
           count(DISTINCT order_id) AS total_orders,
           sum(payment_value) AS paid,
           CAST(sum(payment_value) * 100 AS HUGEINT) AS n,
           count(payment_value) AS m
    FROM pairs
    GROUP BY month
)
SELECT month,
       total_orders,
       CAST(paid AS DECIMAL(38, 2)) AS gross_revenue,
       CASE WHEN m = 0 THEN NULL
            ELSE CAST(sign(n) * ((2 * abs(n) + m) // (2 * m)) / 100 AS DECIMAL(38, 2)) END
           AS avg_order_value
FROM agg
ORDER BY month NULLS FIRST
