SELECT * FROM coverage_mart WHERE best_quiz_score < 0 OR best_quiz_score > 100
