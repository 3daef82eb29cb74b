-- Expected rows of report_blocked_detail, stated in SQL.
SELECT upload_id, row_id,
    coalesce(name, '') || ' (' || coalesce(country, '') || ') — Risk score: ' || CAST(weighted_score AS VARCHAR) || '/100 [' || rag_rating || '] — ' || decision AS detail
FROM job_screened WHERE status = 'BLOCKED'
