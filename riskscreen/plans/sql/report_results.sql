-- Expected rows of report_results, stated in SQL.
SELECT upload_id, row_id, coalesce(name, '') AS client, coalesce(country, '') AS country,
    '£' || format('{:,.0f}', transaction_amount) AS transaction, CAST(weighted_score AS VARCHAR) AS risk_score,
    rag_rating AS rag, decision
FROM job_screened
