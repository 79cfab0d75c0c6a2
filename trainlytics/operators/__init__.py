"""DataFrame-to-DataFrame operators: cleansing, deduplication, joins, rollups,
quality checks, statistics, features and the propensity model."""
