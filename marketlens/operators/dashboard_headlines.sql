-- Headline totals and unweighted means of the monthly, state and weekly KPIs.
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
k2 AS (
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
),
k5 AS (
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
),
m AS (
    SELECT CAST(coalesce(sum(gross_revenue), 0) AS DECIMAL(38, 2)) AS total_revenue,
           CAST(coalesce(sum(total_orders), 0) AS BIGINT) AS total_orders,
           CAST(sum(CAST(round(avg_order_value * 100) AS HUGEINT)) AS HUGEINT) AS s,
           count(avg_order_value) AS c
    FROM k1
),
s AS (SELECT CAST(sum(CAST(round(actual_days * 100) AS HUGEINT)) AS HUGEINT) AS s, count(actual_days) AS c FROM k2),
w AS (SELECT CAST(sum(CAST(round(late_pct * 100) AS HUGEINT)) AS HUGEINT) AS s, count(late_pct) AS c FROM k5)
SELECT m.total_revenue, m.total_orders,
       CASE WHEN m.c = 0 THEN NULL ELSE sign(m.s) * ((2 * abs(m.s) * 10000 + 100 * m.c) // (200 * m.c)) / 10000.0 END AS mean_order_value,
       CASE WHEN s.c = 0 THEN NULL ELSE sign(s.s) * ((2 * abs(s.s) * 10000 + 100 * s.c) // (200 * s.c)) / 10000.0 END AS mean_delivery_days,
       CASE WHEN w.c = 0 THEN NULL ELSE sign(w.s) * ((2 * abs(w.s) * 10000 + 100 * w.c) // (200 * w.c)) / 10000.0 END AS mean_late_rate
FROM m, s, w
