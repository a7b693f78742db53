-- Order ids held by two or more order rows.
SELECT order_id, count(*) AS dupes FROM shop_orders GROUP BY order_id HAVING count(*) > 1
