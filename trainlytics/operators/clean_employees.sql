SELECT * FROM clean_employees
