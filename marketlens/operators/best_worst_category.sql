-- Revenue leader and lowest-rated category of the top twenty.
WITH k4 AS (
    SELECT * FROM (
        WITH pairs AS (
            SELECT lower(coalesce(t.category_name_english, p.category_name)) AS category_name,
                   i.order_id, i.price, r.score
            FROM order_items i
            JOIN products p ON i.product_id = p.product_id
            JOIN shop_orders o ON i.order_id = o.order_id
            LEFT JOIN reviews r ON i.order_id = r.order_id
            LEFT JOIN category_translation t ON lower(p.category_name) = lower(t.category_name_portuguese)
            WHERE lower(o.order_status) = 'delivered'
        ),
        agg AS (
            SELECT category_name,
                   count(DISTINCT order_id) AS total_orders,
                   sum(price) AS revenue,
                   CAST(sum(score) AS HUGEINT) AS ss,
                   count(score) AS sc
            FROM pairs
            GROUP BY category_name
        )
        SELECT category_name, total_orders,
               CAST(revenue AS DECIMAL(38, 2)) AS revenue,
               CASE WHEN sc = 0 THEN NULL ELSE sign(ss) * ((2 * abs(ss) * 100 + sc) // (2 * sc)) / 100.0 END AS avg_score
        FROM agg
        ORDER BY revenue DESC NULLS LAST, category_name NULLS FIRST
    ) ORDER BY revenue DESC NULLS LAST, category_name NULLS FIRST LIMIT 20
),
leader AS (
    SELECT category_name, revenue, avg_score FROM k4 WHERE revenue IS NOT NULL
    ORDER BY revenue DESC, category_name NULLS FIRST LIMIT 1
),
lowest AS (
    SELECT category_name, avg_score FROM k4 WHERE avg_score IS NOT NULL
    ORDER BY avg_score ASC, category_name NULLS FIRST LIMIT 1
)
SELECT (SELECT category_name FROM leader) AS leader_category,
       (SELECT revenue FROM leader) AS leader_revenue,
       (SELECT avg_score FROM leader) AS leader_score,
       (SELECT category_name FROM lowest) AS lowest_category,
       (SELECT avg_score FROM lowest) AS lowest_score
