-- One delivery fact row per delivered order row with a delivery time.
SELECT order_id,
       CAST(year(CAST(purchase_timestamp AS DATE)) AS VARCHAR) || '-' || lpad(CAST((dayofyear(CAST(purchase_timestamp AS DATE)) - isodow(CAST(purchase_timestamp AS DATE)) + 10) // 7 AS VARCHAR), 2, '0') AS week,
       CAST(date_diff('day', CAST(purchase_timestamp AS DATE), CAST(delivered_customer_at AS DATE)) AS INTEGER) AS actual_days,
       CAST(date_diff('day', CAST(purchase_timestamp AS DATE), CAST(estimated_delivery AS DATE)) AS INTEGER) AS promised_days,
       CAST(date_diff('day', CAST(delivered_customer_at AS DATE), CAST(estimated_delivery AS DATE)) AS INTEGER) AS days_early_late,
       coalesce(delivered_customer_at > estimated_delivery, false) AS is_late
FROM shop_orders
WHERE lower(order_status) = 'delivered' AND delivered_customer_at IS NOT NULL
