-- Payment rows, value, value share and mean installments per purchase month and payment type.
WITH pairs AS (
    SELECT strftime(o.purchase_timestamp, '%Y-%m') AS month, p.payment_type, p.payment_value, p.payment_installments
    FROM shop_orders o
    JOIN payments p ON o.order_id = p.order_id
    WHERE lower(o.order_status) = 'delivered'
),
agg AS (
    SELECT month, payment_type,
           count(*) AS payments,
           sum(payment_value) AS value,
           CAST(sum(payment_value) * 100 AS HUGEINT) AS cents,
           CAST(sum(payment_installments) AS HUGEINT) AS inst,
           count(payment_installments) AS inst_n
    FROM pairs
    GROUP BY month, payment_type
),
shares AS (
    SELECT *, CAST(sum(cents) OVER (PARTITION BY month) AS HUGEINT) AS month_cents FROM agg
)
SELECT month, payment_type, payments,
       CAST(value AS DECIMAL(38, 2)) AS payment_value,
       CASE WHEN month_cents IS NULL OR month_cents = 0 OR cents IS NULL THEN NULL
            ELSE sign(cents) * sign(month_cents) * ((2 * abs(cents) * 1000 + abs(month_cents)) // (2 * abs(month_cents))) / 10.0 END
           AS value_pct,
       CASE WHEN inst_n = 0 THEN NULL ELSE sign(inst) * ((2 * abs(inst) * 100 + inst_n) // (2 * inst_n)) / 100.0 END
           AS avg_installments
FROM shares
ORDER BY month NULLS FIRST, payment_value DESC NULLS LAST, payment_type NULLS FIRST
