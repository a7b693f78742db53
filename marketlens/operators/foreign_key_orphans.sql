-- Child reference values with no parent row, for every declared reference.
SELECT 'shop_orders.customer_id' AS child, CAST(c.customer_id AS VARCHAR) AS value, count(*) AS rows FROM shop_orders c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id) GROUP BY c.customer_id
UNION ALL
SELECT 'order_items.order_id' AS child, CAST(c.order_id AS VARCHAR) AS value, count(*) AS rows FROM order_items c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id) GROUP BY c.order_id
UNION ALL
SELECT 'order_items.product_id' AS child, CAST(c.product_id AS VARCHAR) AS value, count(*) AS rows FROM order_items c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id) GROUP BY c.product_id
UNION ALL
SELECT 'order_items.seller_id' AS child, CAST(c.seller_id AS VARCHAR) AS value, count(*) AS rows FROM order_items c WHERE c.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers p WHERE p.seller_id = c.seller_id) GROUP BY c.seller_id
UNION ALL
SELECT 'payments.order_id' AS child, CAST(c.order_id AS VARCHAR) AS value, count(*) AS rows FROM payments c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id) GROUP BY c.order_id
UNION ALL
SELECT 'reviews.order_id' AS child, CAST(c.order_id AS VARCHAR) AS value, count(*) AS rows FROM reviews c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id) GROUP BY c.order_id
