-- Every order row with its purchase month and week labels.
SELECT order_id, purchase_timestamp,
       strftime(purchase_timestamp, '%Y-%m') AS month,
       CAST(year(CAST(purchase_timestamp AS DATE)) AS VARCHAR) || '-' || lpad(CAST((dayofyear(CAST(purchase_timestamp AS DATE)) - isodow(CAST(purchase_timestamp AS DATE)) + 10) // 7 AS VARCHAR), 2, '0') AS week
FROM shop_orders
