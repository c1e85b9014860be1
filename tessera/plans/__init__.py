"""Whole jobs: read inputs by path, run the operators, write outputs.

Each module also offers functions of ``(spark, base_dir)`` that run a job over
the tables stored in ``base_dir`` (one ``<name>.parquet`` per table) and return
its result as a DataFrame.
"""
