-- Expected rows of audit_export_csv, stated in SQL.
SELECT strftime("timestamp", '%Y-%m-%d %H:%M:%S') AS "timestamp", analyst, file_screened, total_clients,
    approved, blocked, high_critical, block_rate_pct, tx_limit, min_age
FROM audit_log
