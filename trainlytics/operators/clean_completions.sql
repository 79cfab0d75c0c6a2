SELECT * FROM clean_completions
