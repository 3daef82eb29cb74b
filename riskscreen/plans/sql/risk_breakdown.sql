-- Expected rows of risk_breakdown, stated in SQL.
SELECT row_id, name, country, country_score, tx_score, kyc_score, age_score, weighted_score, rag_rating FROM screened
