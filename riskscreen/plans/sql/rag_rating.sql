-- Expected rows of rag_rating, stated in SQL.
SELECT row_id, weighted_score, rag_rating FROM screened
