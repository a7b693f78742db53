-- First, peak and last monthly revenue and the growth multiple.
WITH k1 AS (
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
),
months AS (SELECT month, gross_revenue FROM k1 WHERE month IS NOT NULL AND gross_revenue IS NOT NULL),
f AS (SELECT month, gross_revenue FROM months ORDER BY month ASC LIMIT 1),
p AS (SELECT month, gross_revenue FROM months ORDER BY gross_revenue DESC, month ASC LIMIT 1),
l AS (SELECT month, gross_revenue FROM months ORDER BY month DESC LIMIT 1),
g AS (
    SELECT CAST((SELECT gross_revenue FROM f) * 100 AS HUGEINT) AS fc,
           CAST((SELECT gross_revenue FROM l) * 100 AS HUGEINT) AS lc
)
SELECT (SELECT month FROM f) AS first_month,
       (SELECT gross_revenue FROM f) AS first_revenue,
       (SELECT month FROM p) AS peak_month,
       (SELECT gross_revenue FROM p) AS peak_revenue,
       (SELECT month FROM l) AS last_month,
       (SELECT gross_revenue FROM l) AS last_revenue,
       CASE WHEN fc = 0 THEN NULL
            ELSE sign(lc) * sign(fc) * ((2 * abs(lc) * 100 + abs(fc)) // (2 * abs(fc))) / 100.0 END AS growth_multiple
FROM g
