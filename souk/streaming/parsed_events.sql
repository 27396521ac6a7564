-- Reference SQL (DuckDB): order-event records decoded into their payload fields.
WITH r AS (
    SELECT partition, "offset", "timestamp" AS broker_time, decode(value) AS j FROM order_events
), v AS (
    SELECT partition, "offset", broker_time, CASE WHEN json_valid(j) THEN j END AS jv FROM r
), o AS (
    SELECT partition, "offset", broker_time, CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS j FROM v
)
SELECT partition, "offset", broker_time,
    CASE WHEN json_type(j, '$.order_id') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(j, '$.order_id') END AS order_id,
    CASE WHEN json_type(j, '$.customer_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.customer_id') AS BIGINT) END AS customer_id,
    CASE WHEN json_type(j, '$.vendor_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.vendor_id') AS BIGINT) END AS vendor_id,
    CASE WHEN json_type(j, '$.product_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.product_id') AS BIGINT) END AS product_id,
    CASE WHEN json_type(j, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.amount') AS DOUBLE) END AS amount,
    CASE WHEN json_type(j, '$.timestamp') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(j, '$.timestamp') END AS event_time,
    CASE WHEN json_type(j, '$.status') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(j, '$.status') END AS status
FROM o
