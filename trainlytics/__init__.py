"""Workforce-training analytics on Spark.

The library cleans raw HR, course-catalogue and learning-platform event extracts,
rolls them up into employee-skill coverage and department reports, checks declared
data contracts, and trains a completion-propensity forest. Every step is a function
from DataFrames to DataFrames; callers own the SparkSession and the storage paths.
"""

__version__ = "0.1.0"
