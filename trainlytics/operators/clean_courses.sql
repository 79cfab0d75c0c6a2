SELECT * FROM clean_courses
