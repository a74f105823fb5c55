SELECT audit_id, event_type, event_timestamp, user_id, details
FROM audit_entries
WHERE audit_id IS NOT NULL AND event_type IS NOT NULL AND event_timestamp IS NOT NULL
