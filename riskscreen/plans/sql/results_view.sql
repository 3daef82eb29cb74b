-- Expected rows of results_view, stated in SQL.
SELECT row_id, name, age, country, transaction_amount, weighted_score, rag_rating, decision
FROM screened WHERE status = 'BLOCKED' AND regexp_matches(name, 'holdings|ström', 'i')
