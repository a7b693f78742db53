SELECT
    upper(s.state) AS state,
    count(DISTINCT s.seller_id) AS sellers,
    count(DISTINCT i.order_id) AS total_orders,
    CAST(coalesce(sum(i.price), 0) AS DECIMAL(38, 2)) AS revenue
FROM sellers AS s
LEFT JOIN order_items AS i
    ON i.seller_id = s.seller_id
    AND EXISTS (SELECT 1 FROM shop_orders AS o WHERE o.order_id = i.order_id AND lower(o.order_status) = 'delivered')
GROUP BY 1
