-- Expected rows of check_failure_summary, stated in SQL.
SELECT check_no, check_name, CAST(count(*) AS BIGINT) AS uploads_checked,
    CAST(count(*) FILTER (WHERE NOT passed) AS BIGINT) AS uploads_failed,
    CAST(sum(violations) AS BIGINT) AS violations
FROM report GROUP BY check_no, check_name
