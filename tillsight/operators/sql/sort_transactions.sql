-- All purchase rows by purchase time, null times last.
SELECT * FROM purchases ORDER BY transaction_date ASC NULLS LAST
