-- Handling and transit days and late share of every seller state and customer state.
WITH shipments AS (
    SELECT DISTINCT * FROM shop_orders
    WHERE lower(order_status) = 'delivered' AND delivered_carrier_at IS NOT NULL AND delivered_customer_at IS NOT NULL
),
pairs AS (
    SELECT upper(s.state) AS seller_state, upper(c.state) AS customer_state,
           date_diff('day', CAST(purchase_timestamp AS DATE), CAST(delivered_carrier_at AS DATE)) AS handling,
           date_diff('day', CAST(delivered_carrier_at AS DATE), CAST(delivered_customer_at AS DATE)) AS transit,
           coalesce(delivered_customer_at > estimated_delivery, false) AS late
    FROM shipments o
    JOIN (SELECT DISTINCT order_id, seller_id FROM order_items) i USING (order_id)
    JOIN sellers s USING (seller_id)
    JOIN (SELECT customer_id, min(state) AS state FROM customers GROUP BY customer_id) c USING (customer_id)
)
SELECT seller_state, customer_state, count(*) AS shipments,
       sign(sum(handling)) * ((20 * abs(sum(handling)) + count(handling)) // (2 * count(handling))) / 10.0 AS handling_days,
       sign(sum(transit)) * ((20 * abs(sum(transit)) + count(transit)) // (2 * count(transit))) / 10.0 AS transit_days,
       ((2000 * count(*) FILTER (late) + count(*)) // (2 * count(*))) / 10.0 AS late_pct
FROM pairs GROUP BY ALL
