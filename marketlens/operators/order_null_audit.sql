-- Order rows and their NULL customer, purchase time and status counts.
SELECT count(*) AS total_rows,
       sum(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS null_customer,
       sum(CASE WHEN purchase_timestamp IS NULL THEN 1 ELSE 0 END) AS null_timestamp,
       sum(CASE WHEN order_status IS NULL THEN 1 ELSE 0 END) AS null_status
FROM shop_orders
