-- Each event once, if its payload is well-formed JSON.
SELECT DISTINCT event_id, event_time, CASE WHEN json_valid(payload) THEN payload END AS document FROM file_events
