SELECT * FROM coverage_mart WHERE skill IS NULL
