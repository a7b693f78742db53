-- Days from review to answer per product category.
WITH once AS (
    SELECT review_id, order_id, any_value(score) AS score, any_value(answer_timestamp) AS answered, any_value(creation_date) AS created
    FROM reviews GROUP BY ALL
),
categories AS (
    SELECT DISTINCT i.order_id, lower(coalesce(t.category_name_english, p.category_name)) AS category_name
    FROM order_items i JOIN products p USING (product_id)
    LEFT JOIN category_translation t ON lower(t.category_name_portuguese) = lower(p.category_name)
),
rows AS (
    SELECT category_name, coalesce(score <= 2, false) AS poor, answered,
           date_diff('day', CAST(created AS DATE), CAST(answered AS DATE)) AS days
    FROM once JOIN categories USING (order_id)
)
SELECT category_name, count(*) AS total_reviews,
       sign(sum(days)) * ((20 * abs(sum(days)) + count(days)) // (2 * nullif(count(days), 0))) / 10.0 AS answer_days,
       count(*) FILTER (poor) AS poor_reviews,
       sign(sum(days) FILTER (poor)) * ((20 * abs(sum(days) FILTER (poor)) + count(days) FILTER (poor)) // (2 * nullif(count(days) FILTER (poor), 0))) / 10.0 AS poor_answer_days,
       count(*) FILTER (poor AND answered IS NULL) AS poor_unanswered
FROM rows GROUP BY ALL
