-- NULL or repeated primary key values in every keyed table.
SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS copies FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'customers', CAST(NULL AS VARCHAR), count(*) FROM customers WHERE customer_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'sellers' AS table_name, CAST(seller_id AS VARCHAR) AS key_value, count(*) AS copies FROM sellers WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) > 1
UNION ALL
SELECT 'sellers', CAST(NULL AS VARCHAR), count(*) FROM sellers WHERE seller_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'products' AS table_name, CAST(product_id AS VARCHAR) AS key_value, count(*) AS copies FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'products', CAST(NULL AS VARCHAR), count(*) FROM products WHERE product_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'shop_orders' AS table_name, CAST(order_id AS VARCHAR) AS key_value, count(*) AS copies FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'shop_orders', CAST(NULL AS VARCHAR), count(*) FROM shop_orders WHERE order_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'order_items' AS table_name, CAST(order_id AS VARCHAR) || '|' || CAST(order_item_id AS VARCHAR) AS key_value, count(*) AS copies FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL GROUP BY order_id, order_item_id HAVING count(*) > 1
UNION ALL
SELECT 'order_items', CAST(NULL AS VARCHAR), count(*) FROM order_items WHERE order_id IS NULL OR order_item_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'payments' AS table_name, CAST(order_id AS VARCHAR) || '|' || CAST(payment_sequential AS VARCHAR) AS key_value, count(*) AS copies FROM payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL GROUP BY order_id, payment_sequential HAVING count(*) > 1
UNION ALL
SELECT 'payments', CAST(NULL AS VARCHAR), count(*) FROM payments WHERE order_id IS NULL OR payment_sequential IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'reviews' AS table_name, CAST(review_id AS VARCHAR) || '|' || CAST(order_id AS VARCHAR) AS key_value, count(*) AS copies FROM reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL GROUP BY review_id, order_id HAVING count(*) > 1
UNION ALL
SELECT 'reviews', CAST(NULL AS VARCHAR), count(*) FROM reviews WHERE review_id IS NULL OR order_id IS NULL HAVING count(*) > 0
