-- Per-table verdicts of the all-or-nothing load over the extracts as given.
WITH verdicts AS (
    SELECT 'customers' AS table_name, 0 AS pos, count(*) AS rows_read,
           count(*) FILTER (WHERE bad) AS bad_rows
    FROM (
        SELECT (customer_id IS NULL
            OR count(*) OVER (PARTITION BY customer_id) > 1
            OR customer_unique_id IS NULL
            OR length(customer_id) > 40
            OR length(customer_unique_id) > 40
            OR length(zip_code_prefix) > 10
            OR length(city) > 60
            OR length(state) > 2) AS bad
        FROM customers x
    )
    UNION ALL
    SELECT 'sellers' AS table_name, 1 AS pos, count(*) AS rows_read,
           count(*) FILTER (WHERE bad) AS bad_rows
    FROM (
        SELECT (seller_id IS NULL
            OR count(*) OVER (PARTITION BY seller_id) > 1
            OR length(seller_id) > 40
            OR length(zip_code_prefix) > 10
            OR length(city) > 60
            OR length(state) > 2) AS bad
        FROM sellers x
    )
    UNION ALL
    SELECT 'products' AS table_name, 2 AS pos, count(*) AS rows_read,
           count(*) FILTER (WHERE bad) AS bad_rows
    FROM (
        SELECT (product_id IS NULL
            OR count(*) OVER (PARTITION BY product_id) > 1
            OR length(product_id) > 40
            OR length(category_name) > 80) AS bad
        FROM products x
    )
    UNION ALL
    SELECT 'category_translation' AS table_name, 3 AS pos, count(*) AS rows_read,
           count(*) FILTER (WHERE bad) AS bad_rows
    FROM (
        SELECT (length(category_name_portuguese) > 80
            OR length(category_name_english) > 80) AS bad
        FROM category_translation x
    )
    UNION ALL
    SELECT 'shop_orders' AS table_name, 4 AS pos, count(*) AS rows_read,
           count(*) FILTER (WHERE bad) AS bad_rows
    FROM (
        SELECT (order_id IS NULL
            OR count(*) OVER (PARTITION BY order_id) > 1
            OR (customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers WHERE customers.customer_id = x.customer_id))
            OR order_status IS NULL
            OR length(order_id) > 40
            OR length(customer_id) > 40
            OR length(order_status) > 20) AS bad
        FROM shop_orders x
    )
    UNION ALL
    SELECT 'order_items' AS table_name, 5 AS pos, count(*) AS rows_read,
           count(*) FILTER (WHERE bad) AS bad_rows
    FROM (
        SELECT (order_id IS NULL
            OR order_item_id IS NULL
            OR count(*) OVER (PARTITION BY order_id, order_item_id) > 1
            OR (order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders WHERE shop_orders.order_id = x.order_id))
            OR (product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products WHERE products.product_id = x.product_id))
            OR (seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers WHERE sellers.seller_id = x.seller_id))
            OR length(order_id) > 40
            OR length(product_id) > 40
            OR length(seller_id) > 40) AS bad
        FROM order_items x
    )
    UNION ALL
    SELECT 'payments' AS table_name, 6 AS pos, count(*) AS rows_read,
           count(*) FILTER (WHERE bad) AS bad_rows
    FROM (
        SELECT (order_id IS NULL
            OR payment_sequential IS NULL
            OR count(*) OVER (PARTITION BY order_id, payment_sequential) > 1
            OR (order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders WHERE shop_orders.order_id = x.order_id))
            OR length(order_id) > 40
            OR length(payment_type) > 20) AS bad
        FROM payments x
    )
    UNION ALL
    SELECT 'reviews' AS table_name, 7 AS pos, count(*) AS rows_read,
           count(*) FILTER (WHERE bad) AS bad_rows
    FROM (
        SELECT (review_id IS NULL
            OR order_id IS NULL
            OR count(*) OVER (PARTITION BY review_id, order_id) > 1
            OR (order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders WHERE shop_orders.order_id = x.order_id))
            OR score NOT BETWEEN 1 AND 5
            OR length(review_id) > 40
            OR length(order_id) > 40) AS bad
        FROM reviews x
    )
),
overall AS (SELECT sum(bad_rows) = 0 AS loaded FROM verdicts)
SELECT table_name, rows_read, bad_rows, loaded,
       CASE WHEN loaded THEN rows_read ELSE 0 END AS rows_written
FROM verdicts, overall
ORDER BY pos
