-- Expected rows of watchlist_countries, stated in SQL.
SELECT country, is_sanctioned,
    CAST(CASE WHEN is_sanctioned THEN 100 ELSE 60 END AS BIGINT) AS country_score
FROM countries
