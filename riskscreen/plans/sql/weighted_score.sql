-- Expected rows of weighted_score, stated in SQL.
SELECT row_id, country_score, tx_score, kyc_score, age_score, weighted_score FROM screened
