SELECT event_id, quiz_score AS score_text,
       CASE WHEN regexp_full_match(trim(quiz_score, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(quiz_score, ' ') AS DOUBLE) END AS quiz_score
FROM lms_completions
