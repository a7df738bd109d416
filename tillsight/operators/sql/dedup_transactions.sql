-- Distinct purchase rows over all five columns.
SELECT DISTINCT * FROM purchases
