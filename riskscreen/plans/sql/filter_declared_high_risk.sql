-- Expected rows of filter_declared_high_risk, stated in SQL.
SELECT row_id, name, risk_score FROM clients WHERE risk_score > 2
