SELECT e.*, c.skill FROM clean_completions e LEFT JOIN course_skill c ON e.course_id = c.course_id
