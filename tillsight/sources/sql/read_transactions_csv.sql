-- Transaction rows parsed from the raw CSV lines of the transaction files.
WITH prep AS (
    SELECT file_name, line_number,
           regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', '') AS text
    FROM csv_lines WHERE contains(file_name, 'transactions') AND suffix(file_name, '.csv')
),
split AS (
    SELECT *, regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS raw
    FROM prep WHERE text <> '' AND text <> 'customer_id,transaction_date,amount,category'
),
fields AS (
    SELECT *, array_to_string(raw, ',') = text AS well_formed, len(raw) AS n,
           list_transform(raw, lambda f: nullif(CASE WHEN starts_with(f, '"')
                THEN replace(substring(f, 2, length(f) - 2), '""', '"') ELSE f END, '')) AS f
    FROM split
),
parsed AS (
    SELECT *, CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(f[1], '^([+-]?[0-9]+)', 1) AS BIGINT) END AS customer_id, CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)?')
     THEN TRY_CAST(substring(f[2], 1, 10) || ' ' || coalesce(nullif(substring(f[2], 12, 8), ''), '00:00:00') || '.'
                   || rpad(substring(coalesce(regexp_extract(f[2], '\.([0-9]+)$', 1), ''), 1, 6), 6, '0') AS TIMESTAMP) END AS transaction_date,
           CASE WHEN f[3] IS NULL OR f[3] = 'NaN' THEN NULL ELSE TRY_CAST(f[3] AS DOUBLE) END AS amount,
           f[3] IS NULL OR f[3] = 'NaN' OR (regexp_full_match(f[3], '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(f[3] AS DOUBLE) IS NOT NULL) AS amount_ok
    FROM fields
),
good AS (
    SELECT customer_id, transaction_date, amount, f[4] AS category, file_name, line_number
    FROM parsed
    WHERE well_formed AND n = 4 AND (f[1] IS NULL OR customer_id IS NOT NULL)
      AND transaction_date IS NOT NULL AND amount_ok
)
SELECT * FROM good
