-- Expected rows of report_summary, stated in SQL.
SELECT upload_id, CAST(position AS BIGINT) AS position, metric, value FROM (
    SELECT upload_id, 1 AS position, 'Generated' AS metric, strftime("timestamp", '%d %B %Y at %H:%M') AS value FROM job_records
    UNION ALL SELECT upload_id, 2, 'Analyst', analyst FROM job_records
    UNION ALL SELECT upload_id, 3, 'File', file_screened FROM job_records
    UNION ALL SELECT upload_id, 4, 'Total clients screened', CAST(total_clients AS VARCHAR) FROM job_records
    UNION ALL SELECT upload_id, 5, 'Approved', CAST(approved AS VARCHAR) FROM job_records
    UNION ALL SELECT upload_id, 6, 'Blocked', CAST(blocked AS VARCHAR) FROM job_records
    UNION ALL SELECT upload_id, 7, 'Block rate', CASE WHEN total_clients = 0 THEN '0%' ELSE printf('%.1f', block_rate_pct) || '%' END FROM job_records
    UNION ALL SELECT upload_id, 8, 'High / Critical risk', CAST(high_critical AS VARCHAR) FROM job_records
    UNION ALL SELECT upload_id, 9, 'Transaction limit', '£' || format('{:,}', tx_limit) FROM job_records
    UNION ALL SELECT upload_id, 10, 'Minimum age', CAST(min_age AS VARCHAR) FROM job_records
    UNION ALL SELECT upload_id, 11, 'Thresholds applied', 'JMLSG Part I, Chapter 4' FROM job_records
)
