-- Text values longer than their declared limit, in code points.
SELECT 'customers' AS table_name, 'customer_id' AS column_name, customer_id AS value, CAST(length(customer_id) AS INTEGER) AS length FROM customers WHERE length(customer_id) > 40
UNION ALL
SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, customer_unique_id AS value, CAST(length(customer_unique_id) AS INTEGER) AS length FROM customers WHERE length(customer_unique_id) > 40
UNION ALL
SELECT 'customers' AS table_name, 'zip_code_prefix' AS column_name, zip_code_prefix AS value, CAST(length(zip_code_prefix) AS INTEGER) AS length FROM customers WHERE length(zip_code_prefix) > 10
UNION ALL
SELECT 'customers' AS table_name, 'city' AS column_name, city AS value, CAST(length(city) AS INTEGER) AS length FROM customers WHERE length(city) > 60
UNION ALL
SELECT 'customers' AS table_name, 'state' AS column_name, state AS value, CAST(length(state) AS INTEGER) AS length FROM customers WHERE length(state) > 2
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, seller_id AS value, CAST(length(seller_id) AS INTEGER) AS length FROM sellers WHERE length(seller_id) > 40
UNION ALL
SELECT 'sellers' AS table_name, 'zip_code_prefix' AS column_name, zip_code_prefix AS value, CAST(length(zip_code_prefix) AS INTEGER) AS length FROM sellers WHERE length(zip_code_prefix) > 10
UNION ALL
SELECT 'sellers' AS table_name, 'city' AS column_name, city AS value, CAST(length(city) AS INTEGER) AS length FROM sellers WHERE length(city) > 60
UNION ALL
SELECT 'sellers' AS table_name, 'state' AS column_name, state AS value, CAST(length(state) AS INTEGER) AS length FROM sellers WHERE length(state) > 2
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, product_id AS value, CAST(length(product_id) AS INTEGER) AS length FROM products WHERE length(product_id) > 40
UNION ALL
SELECT 'products' AS table_name, 'category_name' AS column_name, category_name AS value, CAST(length(category_name) AS INTEGER) AS length FROM products WHERE length(category_name) > 80
UNION ALL
SELECT 'category_translation' AS table_name, 'category_name_portuguese' AS column_name, category_name_portuguese AS value, CAST(length(category_name_portuguese) AS INTEGER) AS length FROM category_translation WHERE length(category_name_portuguese) > 80
UNION ALL
SELECT 'category_translation' AS table_name, 'category_name_english' AS column_name, category_name_english AS value, CAST(length(category_name_english) AS INTEGER) AS length FROM category_translation WHERE length(category_name_english) > 80
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, order_id AS value, CAST(length(order_id) AS INTEGER) AS length FROM shop_orders WHERE length(order_id) > 40
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, customer_id AS value, CAST(length(customer_id) AS INTEGER) AS length FROM shop_orders WHERE length(customer_id) > 40
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, order_status AS value, CAST(length(order_status) AS INTEGER) AS length FROM shop_orders WHERE length(order_status) > 20
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, order_id AS value, CAST(length(order_id) AS INTEGER) AS length FROM order_items WHERE length(order_id) > 40
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, product_id AS value, CAST(length(product_id) AS INTEGER) AS length FROM order_items WHERE length(product_id) > 40
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name, seller_id AS value, CAST(length(seller_id) AS INTEGER) AS length FROM order_items WHERE length(seller_id) > 40
UNION ALL
SELECT 'payments' AS table_name, 'order_id' AS column_name, order_id AS value, CAST(length(order_id) AS INTEGER) AS length FROM payments WHERE length(order_id) > 40
UNION ALL
SELECT 'payments' AS table_name, 'payment_type' AS column_name, payment_type AS value, CAST(length(payment_type) AS INTEGER) AS length FROM payments WHERE length(payment_type) > 20
UNION ALL
SELECT 'reviews' AS table_name, 'review_id' AS column_name, review_id AS value, CAST(length(review_id) AS INTEGER) AS length FROM reviews WHERE length(review_id) > 40
UNION ALL
SELECT 'reviews' AS table_name, 'order_id' AS column_name, order_id AS value, CAST(length(order_id) AS INTEGER) AS length FROM reviews WHERE length(order_id) > 40
