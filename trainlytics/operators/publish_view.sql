SELECT * FROM stage_completions
