"""Multi-step batch jobs: clean-layer refresh, reporting refresh, marts build,
the daily end-to-end run and the model training run."""
