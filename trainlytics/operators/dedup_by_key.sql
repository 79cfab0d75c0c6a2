SELECT c.course_id, CAST(l.listings AS BIGINT) AS listings, c.course_title, c.target_skill, c.estimated_hours
FROM clean_courses c
JOIN (SELECT course_id, count(*) AS listings FROM course_catalog GROUP BY course_id) l
  ON c.course_id IS NOT DISTINCT FROM NULLIF(l.course_id, '')
