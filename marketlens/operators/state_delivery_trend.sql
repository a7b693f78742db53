-- Mean actual delivery days per upper-cased customer state and purchase month.
WITH pairs AS (
    SELECT upper(c.state) AS state,
           strftime(o.purchase_timestamp, '%Y-%m') AS month,
           date_diff('day', CAST(o.purchase_timestamp AS DATE), CAST(o.delivered_customer_at AS DATE)) AS actual
    FROM shop_orders o
    JOIN customers c ON o.customer_id = c.customer_id
    WHERE lower(o.order_status) = 'delivered' AND o.delivered_customer_at IS NOT NULL
),
agg AS (
    SELECT state, month, count(*) AS total_orders, CAST(sum(actual) AS HUGEINT) AS s, count(actual) AS c
    FROM pairs
    GROUP BY state, month
)
SELECT state, month, total_orders,
       CASE WHEN c = 0 THEN NULL ELSE sign(s) * ((2 * abs(s) * 10 + c) // (2 * c)) / 10.0 END AS actual_days
FROM agg
ORDER BY state NULLS FIRST, month NULLS FIRST
