-- Expected rows of rag_distribution, stated in SQL.
SELECT CAST(b.position AS BIGINT) AS position, b.rating, CAST(count(s.row_id) AS BIGINT) AS clients
FROM (VALUES (1, 'Low'), (2, 'Medium'), (3, 'High'), (4, 'Critical')) AS b(position, rating)
LEFT JOIN screened s ON s.rag_rating = b.rating
GROUP BY b.position, b.rating
