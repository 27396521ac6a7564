-- Reference SQL (DuckDB) for the product cleaner.
WITH src AS (
    SELECT id, CASE WHEN name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE name END AS name, CASE WHEN category IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE category END AS category, CASE WHEN price IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE price END AS price, vendor_id, CASE WHEN stock IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE stock END AS stock
    FROM raw_products
), keyed AS (
    SELECT DISTINCT id, name, category,
        CASE WHEN regexp_full_match(price, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price_number,
        CASE WHEN CASE WHEN regexp_full_match(price, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NULL THEN price END AS price_text,
        vendor_id,
        CASE WHEN regexp_full_match(stock, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(stock, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS stock_number,
        CASE WHEN CASE WHEN regexp_full_match(stock, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(stock, '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NULL THEN stock END AS stock_text
    FROM src
)
SELECT id, name, coalesce(category, 'Uncategorized') AS category,
    round_even(coalesce(price_number, 0.0) * 100, 0) / 100 AS price,
    vendor_id,
    CAST(trunc(coalesce(stock_number, 0.0)) AS INTEGER) AS stock
FROM keyed
