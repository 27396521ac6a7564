-- Reference SQL (DuckDB): events per day of broker time that came over an hour late.
WITH e AS (
    SELECT broker_time, CASE WHEN regexp_full_match(regexp_replace(event_time, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?')
        THEN TRY_CAST(regexp_replace(event_time, '^\s+|\s+$', '', 'g') AS TIMESTAMP) END AS t FROM parsed_events
)
SELECT CAST(broker_time AS DATE) AS broker_day, count(*) AS events, count(*) FILTER (broker_time > t + INTERVAL 1 HOUR) AS late_events,
    CAST(((20000 * count(*) FILTER (broker_time > t + INTERVAL 1 HOUR) + count(*)) // (2 * count(*))) / 100 AS DECIMAL(5,2)) AS late_percentage
FROM e WHERE t IS NOT NULL AND broker_time IS NOT NULL GROUP BY 1
