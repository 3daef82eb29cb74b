-- Expected rows of amount_vs_score, stated in SQL.
SELECT row_id, name, transaction_amount, weighted_score, rag_rating FROM screened
