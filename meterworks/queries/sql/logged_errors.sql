-- The logged predictions that can be scored, with their error.
SELECT *, predicted - actual AS miss
FROM forecast_log
WHERE miss::VARCHAR !~ '-?(nan|inf)'
