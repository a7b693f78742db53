-- Mean actual, promised and early/late days per upper-cased customer state.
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
