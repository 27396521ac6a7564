-- Reference SQL (DuckDB) for the cleaning audit.
WITH o AS (
    SELECT DISTINCT id, customer_id, vendor_id, order_date, status,
        CASE WHEN regexp_full_match(total_amount, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(total_amount, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS amount_number,
        CASE WHEN CASE WHEN regexp_full_match(total_amount, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(total_amount, '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NULL THEN total_amount END AS amount_text
    FROM (SELECT id, customer_id, vendor_id, CASE WHEN order_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE order_date END AS order_date, CASE WHEN status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE status END AS status, CASE WHEN total_amount IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE total_amount END AS total_amount FROM raw_orders)
)
SELECT 'vendors' AS table_name, (SELECT count(*) FROM raw_vendors) AS rows_before,
    (SELECT count(*) FROM clean_vendors) AS rows_after,
    (SELECT count(*) FROM raw_vendors) - (SELECT count(*) FROM clean_vendors) AS rows_dropped,
    CAST(NULL AS BIGINT) AS negative_amounts
UNION ALL
SELECT 'products', (SELECT count(*) FROM raw_products), (SELECT count(*) FROM clean_products),
    (SELECT count(*) FROM raw_products) - (SELECT count(*) FROM clean_products), NULL
UNION ALL
SELECT 'customers', (SELECT count(*) FROM raw_customers), (SELECT count(*) FROM clean_customers),
    (SELECT count(*) FROM raw_customers) - (SELECT count(*) FROM clean_customers), NULL
UNION ALL
SELECT 'orders', (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM clean_orders),
    (SELECT count(*) FROM raw_orders) - (SELECT count(*) FROM clean_orders),
    (SELECT count(*) FROM o WHERE amount_number < 0)
UNION ALL
SELECT 'payments', (SELECT count(*) FROM raw_payments), (SELECT count(*) FROM clean_payments),
    (SELECT count(*) FROM raw_payments) - (SELECT count(*) FROM clean_payments), NULL
