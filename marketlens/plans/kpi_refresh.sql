-- Row counts of the five stored KPI tables.
SELECT 'monthly_revenue' AS kpi_name, count(*) AS row_count FROM (
    WITH pairs AS (
        SELECT strftime(o.purchase_timestamp, '%Y-%m') AS month, o.order_id, p.payment_value
        FROM shop_orders o
        JOIN payments p ON o.order_id = p.order_id
        WHERE lower(o.order_status) = 'delivered'
    ),
    agg AS (
        SELECT month,
               count(DISTINCT order_id) AS total_orders,
               sum(payment_value) AS paid,
               CAST(sum(payment_value) * 100 AS HUGEINT) AS n,
               count(payment_value) AS m
        FROM pairs
        GROUP BY month
    )
    SELECT month,
           total_orders,
           CAST(paid AS DECIMAL(38, 2)) AS gross_revenue,
           CASE WHEN m = 0 THEN NULL
                ELSE CAST(sign(n) * ((2 * abs(n) + m) // (2 * m)) / 100 AS DECIMAL(38, 2)) END
               AS avg_order_value
    FROM agg
    ORDER BY month NULLS FIRST
)
UNION ALL
SELECT 'delivery_by_state' AS kpi_name, count(*) AS row_count FROM (
    WITH pairs AS (
        SELECT upper(c.state) AS state,
               date_diff('day', CAST(o.purchase_timestamp AS DATE), CAST(o.delivered_customer_at AS DATE)) AS actual,
               date_diff('day', CAST(o.purchase_timestamp AS DATE), CAST(o.estimated_delivery AS DATE)) AS promised,
               date_diff('day', CAST(o.delivered_customer_at AS DATE), CAST(o.estimated_delivery AS DATE)) AS margin
        FROM shop_orders o
        JOIN customers c ON o.customer_id = c.customer_id
        WHERE lower(o.order_status) = 'delivered' AND o.delivered_customer_at IS NOT NULL
    ),
    agg AS (
        SELECT state, count(*) AS total_orders,
               CAST(sum(actual) AS HUGEINT) AS sa, count(actual) AS ca,
               CAST(sum(promised) AS HUGEINT) AS sp, count(promised) AS cp,
               CAST(sum(margin) AS HUGEINT) AS sm, count(margin) AS cm
        FROM pairs
        GROUP BY state
    )
    SELECT state, total_orders,
           CASE WHEN ca = 0 THEN NULL ELSE sign(sa) * ((2 * abs(sa) * 10 + ca) // (2 * ca)) / 10.0 END AS actual_days,
           CASE WHEN cp = 0 THEN NULL ELSE sign(sp) * ((2 * abs(sp) * 10 + cp) // (2 * cp)) / 10.0 END AS promised_days,
           CASE WHEN cm = 0 THEN NULL ELSE sign(sm) * ((2 * abs(sm) * 10 + cm) // (2 * cm)) / 10.0 END AS days_early_late
    FROM agg
    ORDER BY actual_days DESC NULLS LAST, state NULLS FIRST
)
UNION ALL
SELECT 'seller_scorecard' AS kpi_name, count(*) AS row_count FROM (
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
UNION ALL
SELECT 'category_performance' AS kpi_name, count(*) AS row_count FROM (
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
)
UNION ALL
SELECT 'weekly_late_rate' AS kpi_name, count(*) AS row_count FROM (
    WITH rows_ AS (
        SELECT CAST(year(CAST(purchase_timestamp AS DATE)) AS VARCHAR) || '-' ||
               lpad(CAST((dayofyear(CAST(purchase_timestamp AS DATE)) - isodow(CAST(purchase_timestamp AS DATE)) + 10) // 7 AS VARCHAR), 2, '0')
                   AS week,
               delivered_customer_at > estimated_delivery AS late
        FROM shop_orders
        WHERE lower(order_status) = 'delivered' AND delivered_customer_at IS NOT NULL
    ),
    agg AS (
        SELECT week, count(*) AS total_orders, count(*) FILTER (WHERE late) AS late_orders
        FROM rows_
        GROUP BY week
    )
    SELECT week, total_orders, late_orders,
           ((2 * late_orders * 1000 + total_orders) // (2 * total_orders)) / 10.0 AS late_pct
    FROM agg
    WHERE total_orders >= 10
    ORDER BY week NULLS FIRST
)
