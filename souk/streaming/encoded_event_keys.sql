-- Reference SQL (DuckDB): keys of the records that re-encode (complete and well
-- timed); the message text itself is checked by decoding it again.
SELECT partition, "offset" FROM parsed_events
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND vendor_id IS NOT NULL AND product_id IS NOT NULL
  AND amount IS NOT NULL AND status IS NOT NULL
  AND regexp_full_match(regexp_replace(event_time, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?')
  AND TRY_CAST(regexp_replace(event_time, '^\s+|\s+$', '', 'g') AS TIMESTAMP) IS NOT NULL
