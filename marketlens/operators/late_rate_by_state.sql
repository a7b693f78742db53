-- Late-delivery rate per upper-cased customer state.
WITH pairs AS (
    SELECT upper(c.state) AS state, o.delivered_customer_at > o.estimated_delivery AS late
    FROM shop_orders o
    JOIN customers c ON o.customer_id = c.customer_id
    WHERE lower(o.order_status) = 'delivered' AND o.delivered_customer_at IS NOT NULL
),
agg AS (
    SELECT state, count(*) AS total_orders, count(*) FILTER (WHERE late) AS late_orders
    FROM pairs GROUP BY state
)
SELECT state, total_orders, late_orders,
       ((2 * late_orders * 1000 + total_orders) // (2 * total_orders)) / 10.0 AS late_pct
FROM agg
