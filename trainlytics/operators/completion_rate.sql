SELECT employee_id, skills_completed, skills_touched, completion_rate FROM rated
