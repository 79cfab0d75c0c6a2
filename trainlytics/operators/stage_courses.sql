SELECT * FROM stage_courses
