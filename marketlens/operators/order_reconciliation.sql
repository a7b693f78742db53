-- Every order id in orders, lines or payments with totals and flags.
WITH ids AS (
    SELECT order_id FROM shop_orders
    UNION SELECT order_id FROM order_items
    UNION SELECT order_id FROM payments
),
o AS (SELECT DISTINCT order_id FROM shop_orders),
i AS (SELECT order_id, sum(price + freight_value) AS items_total FROM order_items GROUP BY order_id),
p AS (SELECT order_id, sum(payment_value) AS pay_total FROM payments GROUP BY order_id)
SELECT ids.order_id,
       o.order_id IS NOT NULL AS in_orders,
       i.order_id IS NOT NULL AS has_items,
       p.order_id IS NOT NULL AS has_payments,
       CAST(i.items_total AS DECIMAL(38, 2)) AS items_total,
       CAST(p.pay_total AS DECIMAL(38, 2)) AS pay_total,
       CAST(p.pay_total - i.items_total AS DECIMAL(38, 2)) AS diff,
       abs(p.pay_total - i.items_total) > 0.05 AS mismatch
FROM ids
LEFT JOIN o ON ids.order_id = o.order_id
LEFT JOIN i ON ids.order_id = i.order_id
LEFT JOIN p ON ids.order_id = p.order_id
