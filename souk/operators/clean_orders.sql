-- Reference SQL (DuckDB) for the order cleaner: repeats once, rows without
-- a non-negative amount dropped, amounts rounded, dates parsed.
WITH src AS (
    SELECT id, customer_id, vendor_id, CASE WHEN order_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE order_date END AS order_date, CASE WHEN status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE status END AS status, CASE WHEN total_amount IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE total_amount END AS total_amount
    FROM raw_orders
), keyed AS (
    SELECT DISTINCT id, customer_id, vendor_id, order_date, status,
        CASE WHEN regexp_full_match(total_amount, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(total_amount, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS amount_number,
        CASE WHEN CASE WHEN regexp_full_match(total_amount, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(total_amount, '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NULL THEN total_amount END AS amount_text
    FROM src
), parsed AS (
    SELECT id, customer_id, vendor_id, CASE WHEN regexp_full_match(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?') THEN TRY_CAST(regexp_replace(order_date, '^\s+|\s+$', '', 'g') AS TIMESTAMP) END AS order_date, status,
        round_even(amount_number * 100, 0) / 100 AS total_amount
    FROM keyed
    WHERE amount_number >= 0
)
SELECT id, customer_id, vendor_id, CAST(order_date AS TIMESTAMP) AS order_date, status, total_amount,
    CAST(month(order_date) AS INTEGER) AS order_month, CAST(year(order_date) AS INTEGER) AS order_year
FROM parsed
