SELECT course_id, estimated_hours AS hours_text,
       CASE WHEN regexp_full_match(trim(estimated_hours, ' '), '[0-9]+')
            THEN TRY_CAST(trim(estimated_hours, ' ') AS INTEGER) END AS estimated_hours
FROM course_catalog
