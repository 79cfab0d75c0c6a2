SELECT event_id,
       enrolled_date AS enrolled_text,
       CASE WHEN regexp_full_match(enrolled_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(enrolled_date, '%Y-%m-%d') AS DATE) END AS enrolled_date,
       completed_date AS completed_text,
       CASE WHEN regexp_full_match(completed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(completed_date, '%Y-%m-%d') AS DATE) END AS completed_date
FROM lms_completions
