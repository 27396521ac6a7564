-- Reference SQL (DuckDB): decoded events mapped onto order rows.
SELECT partition, "offset", customer_id, vendor_id,
    CASE WHEN regexp_full_match(regexp_replace(event_time, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?')
         THEN TRY_CAST(regexp_replace(event_time, '^\s+|\s+$', '', 'g') AS TIMESTAMP) END AS order_date,
    status,
    TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(12,2)) AS total_amount,
    CAST(NULL AS INTEGER) AS order_month, CAST(NULL AS INTEGER) AS order_year
FROM parsed_events
