-- Review scores of delivered orders, late versus on time, over order-row x review-row pairs.
WITH facts AS (
    SELECT order_id,
           CASE WHEN coalesce(delivered_customer_at > estimated_delivery, false) THEN 'late' ELSE 'on_time' END AS lateness
    FROM shop_orders
    WHERE lower(order_status) = 'delivered' AND delivered_customer_at IS NOT NULL
),
per_order AS (
    SELECT f.lateness,
           count(r.order_id) > 0 AS reviewed,
           CAST(sum(r.score) AS HUGEINT) AS s,
           count(r.score) AS c,
           count(*) FILTER (WHERE r.score <= 2) AS poor
    FROM (SELECT *, row_number() OVER () AS row_key FROM facts) f
    LEFT JOIN reviews r ON f.order_id = r.order_id
    GROUP BY f.row_key, f.lateness
),
agg AS (
    SELECT lateness, count(*) AS delivered_orders, count(*) FILTER (WHERE reviewed) AS reviewed_orders,
           CAST(sum(c) AS BIGINT) AS scored_reviews, CAST(sum(s) AS HUGEINT) AS s, CAST(sum(c) AS HUGEINT) AS c,
           CAST(sum(poor) AS HUGEINT) AS poor
    FROM per_order
    GROUP BY lateness
)
SELECT lateness, delivered_orders, reviewed_orders, scored_reviews,
       CASE WHEN c = 0 THEN NULL ELSE sign(s) * ((2 * abs(s) * 100 + c) // (2 * c)) / 100.0 END AS avg_score,
       CASE WHEN c = 0 THEN NULL ELSE ((2 * poor * 1000 + c) // (2 * c)) / 10.0 END AS poor_pct
FROM agg
ORDER BY lateness
