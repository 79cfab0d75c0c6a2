SELECT * FROM dept_mart
