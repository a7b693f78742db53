-- High-volume sellers with very poor reviews.
WITH k3 AS (
    WITH pairs AS (
        SELECT i.seller_id, i.order_id, i.price, r.score
        FROM order_items i
        JOIN shop_orders o ON i.order_id = o.order_id
        LEFT JOIN reviews r ON i.order_id = r.order_id
        WHERE lower(o.order_status) = 'delivered'
    ),
    agg AS (
        SELECT seller_id,
               count(DISTINCT order_id) AS total_orders,
               sum(price) AS revenue,
               CAST(sum(score) AS HUGEINT) AS ss,
               count(score) AS sc,
               count(*) FILTER (WHERE score <= 2) AS poor_reviews
        FROM pairs
        GROUP BY seller_id
    )
    SELECT seller_id, total_orders,
           CAST(revenue AS DECIMAL(38, 2)) AS total_revenue,
           CASE WHEN sc = 0 THEN NULL ELSE sign(ss) * ((2 * abs(ss) * 100 + sc) // (2 * sc)) / 100.0 END
               AS avg_review_score,
           poor_reviews
    FROM agg
    WHERE total_orders >= 10
    ORDER BY avg_review_score ASC NULLS FIRST, seller_id NULLS FIRST
)
SELECT seller_id, total_orders, total_revenue, avg_review_score, poor_reviews,
       ((2 * poor_reviews * 100 + total_orders) // (2 * total_orders)) / 100.0 AS poor_share
FROM k3
WHERE total_orders >= 100 AND avg_review_score < 2.5 AND poor_reviews * 2 > total_orders
