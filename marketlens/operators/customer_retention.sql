-- Persons of each cohort who bought again, by months since their first purchase.
WITH visits AS (
    SELECT DISTINCT c.customer_unique_id AS person, date_trunc('month', o.purchase_timestamp) AS month
    FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
    WHERE lower(o.order_status) = 'delivered' AND o.purchase_timestamp IS NOT NULL
),
firsts AS (SELECT person, min(month) AS cohort FROM visits GROUP BY person),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort,
       CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       count(*) AS customers,
       any_value(cohort_size) AS cohort_size,
       CAST((2000 * count(*) + any_value(cohort_size)) // (2 * any_value(cohort_size)) AS DOUBLE) / 10 AS retention_pct
FROM visits JOIN firsts USING (person) JOIN sizes USING (cohort)
GROUP BY cohort, month
