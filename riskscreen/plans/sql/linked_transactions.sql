WITH counting AS (
    SELECT * FROM (
        SELECT s.*, u.uploaded_at, u.tx_limit,
            row_number() OVER (PARTITION BY s.name, s.transaction_amount, u.file_name
                               ORDER BY u.uploaded_at DESC, s.upload_id DESC) AS rn
        FROM job_screened s JOIN uploads u USING (upload_id)
        WHERE s.name IS NOT NULL
    ) WHERE rn = 1 AND status = 'APPROVED'
)
SELECT a.row_id, a.upload_id, a.name, a.transaction_amount, a.uploaded_at, a.tx_limit,
    count(*) AS linked_count, sum(b.transaction_amount) AS linked_total, min(b.uploaded_at) AS first_linked_at
FROM counting a
JOIN counting b ON a.name = b.name AND b.uploaded_at BETWEEN a.uploaded_at - INTERVAL 90 DAY AND a.uploaded_at
GROUP BY ALL
HAVING round(sum(b.transaction_amount), 2) > a.tx_limit
