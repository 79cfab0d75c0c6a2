SELECT event_id, employee_id, course_id, enrolled_date, completed_date, quiz_score, status, event_ts AT TIME ZONE 'UTC' AS event_ts FROM lms_completions
