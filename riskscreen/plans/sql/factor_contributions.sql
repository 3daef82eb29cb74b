-- Expected rows of factor_contributions, stated in SQL.
SELECT row_id, factor, raw_score, weight, points, weighted_score FROM (
    SELECT row_id, 'Country risk' AS factor, country_score AS raw_score, 0.4::DOUBLE AS weight, country_score * 4 / 10.0::DOUBLE AS points, weighted_score FROM screened
    UNION ALL SELECT row_id, 'Transaction risk', tx_score, 0.3::DOUBLE, tx_score * 3 / 10.0::DOUBLE, weighted_score FROM screened
    UNION ALL SELECT row_id, 'KYC risk', kyc_score, 0.2::DOUBLE, kyc_score * 2 / 10.0::DOUBLE, weighted_score FROM screened
    UNION ALL SELECT row_id, 'Age risk', age_score, 0.1::DOUBLE, age_score * 1 / 10.0::DOUBLE, weighted_score FROM screened
)
