-- Expected rows of check_required_columns, stated in SQL.
SELECT upload_id, column_name, CAST(position AS BIGINT) AS position FROM (
    SELECT upload_id, unnest(['name', 'age', 'country', 'is_verified', 'transaction_amount', 'risk_score']) AS column_name,
           unnest(generate_series(1, 6)) AS position, header
    FROM uploads
) WHERE NOT coalesce(list_contains(header, column_name), false)
