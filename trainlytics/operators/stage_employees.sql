SELECT * FROM stage_employees
