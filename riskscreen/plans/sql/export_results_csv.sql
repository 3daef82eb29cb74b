-- Expected rows of export_results_csv, stated in SQL.
SELECT name, country, weighted_score, rag_rating, decision FROM screened
