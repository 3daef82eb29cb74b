-- Expected rows of explain_score, stated in SQL.
SELECT row_id,
    'Why ' || coalesce(name, '') || ' scored ' || CAST(weighted_score AS VARCHAR) || '/100:' || chr(10) ||
    '- Country risk — ' || country_note || ' → raw score ' || CAST(country_score AS VARCHAR) || '/100 → ' || printf('%.1f', country_score * 4 / 10.0::DOUBLE) || ' points (40% weight)' || chr(10) ||
    '- Transaction risk — £' || format('{:,.0f}', transaction_amount) || ' vs £50,000 limit → raw score ' || CAST(tx_score AS VARCHAR) || '/100 → ' || printf('%.1f', tx_score * 3 / 10.0::DOUBLE) || ' points (30% weight)' || chr(10) ||
    '- KYC risk — ' || CASE WHEN is_verified THEN 'Verified' ELSE 'Not verified' END || ' → raw score ' || CAST(kyc_score AS VARCHAR) || '/100 → ' || printf('%.1f', kyc_score * 2 / 10.0::DOUBLE) || ' points (20% weight)' || chr(10) ||
    '- Age risk — Age ' || CAST(age AS VARCHAR) || ' → raw score ' || CAST(age_score AS VARCHAR) || '/100 → ' || printf('%.1f', age_score * 1 / 10.0::DOUBLE) || ' points (10% weight)' AS explanation
FROM screened
