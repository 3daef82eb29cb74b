-- Expected rows of export_blocked_csv, stated in SQL.
SELECT name, country, weighted_score, rag_rating, decision FROM screened WHERE contains(decision, 'BLOCKED')
