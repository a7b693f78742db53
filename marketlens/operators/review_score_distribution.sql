-- Review rows per score and each score's share of all rows.
WITH c AS (SELECT score, count(*) AS total FROM reviews GROUP BY score),
t AS (SELECT sum(total) AS n FROM c)
SELECT score, total, ((2 * total * 1000 + n) // (2 * n)) / 10.0 AS pct
FROM c, t
ORDER BY score NULLS FIRST
