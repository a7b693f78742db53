-- Median and 90th percentile of delivery days per upper-cased state: the value at rank ceil(q * n).
WITH pairs AS (
    SELECT upper(c.state) AS state,
           date_diff('day', CAST(o.purchase_timestamp AS DATE), CAST(o.delivered_customer_at AS DATE)) AS days
    FROM shop_orders o
    JOIN customers c ON o.customer_id = c.customer_id
    WHERE lower(o.order_status) = 'delivered'
      AND o.delivered_customer_at IS NOT NULL AND o.purchase_timestamp IS NOT NULL
),
ranked AS (
    SELECT state, days,
           row_number() OVER (PARTITION BY state ORDER BY days) AS pos,
           count(*) OVER (PARTITION BY state) AS n
    FROM pairs
)
SELECT state,
       max(n) AS total_orders,
       CAST(min(days) FILTER (WHERE pos >= (n * 5 + 9) // 10) AS INTEGER) AS p50_days,
       CAST(min(days) FILTER (WHERE pos >= (n * 9 + 9) // 10) AS INTEGER) AS p90_days
FROM ranked
GROUP BY state
ORDER BY state NULLS FIRST
