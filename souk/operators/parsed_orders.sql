-- Reference SQL (DuckDB): raw order rows, repeats included, with the amount
-- parsed as the order cleaner parses it but neither rounded nor filtered.
SELECT id, customer_id, vendor_id, order_date, status,
    CASE WHEN regexp_full_match(CASE WHEN total_amount IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE total_amount END, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(CASE WHEN total_amount IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE total_amount END, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_amount
FROM raw_orders
