-- Expected rows of watchlist_load, stated in SQL.
SELECT * FROM entries
