-- Customers without customer_unique_id and orders without order_status.
SELECT 'customers' AS table_name, customer_id AS row_id, 'customer_unique_id' AS column_name
FROM customers WHERE customer_unique_id IS NULL
UNION ALL
SELECT 'shop_orders', order_id, 'order_status' FROM shop_orders WHERE order_status IS NULL
