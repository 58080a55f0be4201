"""Statistical models and similarity search for the stored time series.

Functions that run on executors are nested and depend only on numpy and pandas, so this package does not need to
be installed on the executors.
"""
