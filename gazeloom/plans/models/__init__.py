"""Statistical models.

Spark first aggregates the timepoints into sufficient statistics, such as a histogram or a few sums,
so no task holds all observations of a dataset in memory.
"""
