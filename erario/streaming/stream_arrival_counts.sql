-- uses: routed_records
SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_on, coalesce(dataset, 'unrouted') AS dataset,
    count(*) AS records, count(DISTINCT event_id) AS messages, count(DISTINCT entity) AS entity_count
FROM routed_records
GROUP BY ALL
