-- Reviews scored outside 1 to 5.
SELECT review_id, order_id, score FROM reviews WHERE score < 1 OR score > 5
