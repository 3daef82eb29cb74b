-- Expected rows of normalize_clients, stated in SQL.
SELECT * FROM clients
