-- Expected rows of client_lookup, stated in SQL.
SELECT upload_id, name, row_id, weighted_score, rag_rating, decision FROM (
    SELECT *, row_number() OVER (PARTITION BY upload_id, name ORDER BY line_no, row_id) AS rn FROM screened WHERE name IS NOT NULL
) WHERE rn = 1
