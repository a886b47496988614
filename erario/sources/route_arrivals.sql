-- uses: routed_records
SELECT event_id, record_idx, entity, object_key, dataset FROM routed_records
