SELECT * FROM coverage_mart
