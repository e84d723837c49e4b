-- The first nine stored price rows in full-row ascending order, NULLs first.
SELECT * FROM price_history
ORDER BY name ASC NULLS FIRST, date ASC NULLS FIRST, open ASC NULLS FIRST, high ASC NULLS FIRST,
         low ASC NULLS FIRST, close ASC NULLS FIRST, adj_close ASC NULLS FIRST, volume ASC NULLS FIRST
LIMIT 9
