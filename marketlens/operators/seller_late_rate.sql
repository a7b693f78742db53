-- Late-delivery rate per seller over the distinct delivered orders it has lines in.
WITH lateness AS (
    SELECT order_id, bool_or(coalesce(delivered_customer_at > estimated_delivery, false)) AS late
    FROM shop_orders
    WHERE lower(order_status) = 'delivered' AND delivered_customer_at IS NOT NULL
    GROUP BY order_id
),
per_order AS (
    SELECT DISTINCT i.seller_id, i.order_id, l.late
    FROM order_items i
    JOIN lateness l ON i.order_id = l.order_id
),
agg AS (
    SELECT seller_id, count(*) AS total_orders, count(*) FILTER (WHERE late) AS late_orders
    FROM per_order
    GROUP BY seller_id
)
SELECT seller_id, total_orders, late_orders,
       ((2 * late_orders * 1000 + total_orders) // (2 * total_orders)) / 10.0 AS late_pct
FROM agg
WHERE total_orders >= 10
ORDER BY late_pct DESC, seller_id NULLS FIRST
