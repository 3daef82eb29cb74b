-- Expected rows of watchlist_fallback, stated in SQL.
SELECT * FROM entries
