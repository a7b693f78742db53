-- Pairs of products in delivered baskets, with their lift over chance.
WITH baskets AS (
    SELECT DISTINCT i.order_id, i.product_id
    FROM order_items i
    WHERE i.product_id IS NOT NULL
      AND i.order_id IN (SELECT order_id FROM shop_orders WHERE lower(order_status) = 'delivered')
),
sizes AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT product_a, product_b, orders_both, a.n AS orders_a, b.n AS orders_b,
       CAST((200 * orders_both * (SELECT count(DISTINCT order_id) FROM baskets) + a.n * b.n) // (2 * a.n * b.n) AS DOUBLE) / 100 AS lift
FROM pairs JOIN sizes a ON product_a = a.product_id JOIN sizes b ON product_b = b.product_id
