-- Expected rows of watchlist_change_impact: lines whose country score or status differs
-- between watchlist 1 and the current document.
SELECT row_id, country, old_country_score, new_country_score, old_status, new_status FROM (
    SELECT f.row_id, f.country,
        CAST(CASE WHEN o.is_sanctioned THEN 100 WHEN NOT o.is_sanctioned THEN 60 ELSE 0 END AS BIGINT) AS old_country_score,
        CAST(CASE WHEN f.is_sanctioned THEN 100 WHEN NOT f.is_sanctioned THEN 60 ELSE 0 END AS BIGINT) AS new_country_score,
        CASE WHEN coalesce(o.is_sanctioned, false) OR NOT f.is_verified OR f.age < 18 OR f.transaction_amount > 50000
             THEN 'BLOCKED' ELSE 'APPROVED' END AS old_status,
        CASE WHEN coalesce(f.is_sanctioned, false) OR NOT f.is_verified OR f.age < 18 OR f.transaction_amount > 50000
             THEN 'BLOCKED' ELSE 'APPROVED' END AS new_status
    FROM flagged f
    LEFT JOIN (
        SELECT country, bool_or(category = 'sanctioned') AS is_sanctioned FROM (
            SELECT 'sanctioned' AS category, unnest(sanctioned_countries).country AS country FROM watchlists WHERE watchlist_id = 1
            UNION ALL
            SELECT 'high_risk', unnest(high_risk_countries).country FROM watchlists WHERE watchlist_id = 1
        ) WHERE country IS NOT NULL GROUP BY country
    ) o ON o.country = f.country
) WHERE old_country_score <> new_country_score OR old_status <> new_status
