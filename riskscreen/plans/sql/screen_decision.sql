-- Expected rows of screen_decision, stated in SQL.
SELECT row_id, decision, status FROM screened
