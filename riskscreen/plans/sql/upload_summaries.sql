-- Expected rows of upload_summaries, stated in SQL.
SELECT r.upload_id, r.total_clients, r.approved, r.blocked, r.high_critical, r.block_rate_pct,
    CAST(count(s.row_id) FILTER (WHERE s.rag_rating = 'Low') AS BIGINT) AS low,
    CAST(count(s.row_id) FILTER (WHERE s.rag_rating = 'Medium') AS BIGINT) AS medium,
    CAST(count(s.row_id) FILTER (WHERE s.rag_rating = 'High') AS BIGINT) AS high,
    CAST(count(s.row_id) FILTER (WHERE s.rag_rating = 'Critical') AS BIGINT) AS critical
FROM job_records r LEFT JOIN job_screened s USING (upload_id)
GROUP BY ALL
