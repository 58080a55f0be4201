"""Predefined plans: functions of ``(spark, data_dir)`` that run an operator or a job on a directory of tables.

Plans never modify the data directory. Those that run a job use a trial warehouse in the shared scratch directory.
``sql/`` holds reference SQL for most plans; the tests run it in DuckDB and compare the results.
"""
