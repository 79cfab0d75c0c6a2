SELECT event_id, raw_status, completed_date,
       CASE WHEN completed_date IS NOT NULL THEN 'completed' ELSE raw_status END AS status,
       (CASE WHEN completed_date IS NOT NULL THEN 'completed' ELSE raw_status END) IS DISTINCT FROM raw_status AS promoted
FROM v_events
