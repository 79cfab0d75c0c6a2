SELECT table_name, column_name, test, failures, failures = 0 AS passed FROM mart_checks
