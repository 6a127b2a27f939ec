"""Job entry points. Each plan takes ``(spark, data_dir)`` and runs one job on a dataset directory.

Plans never modify their dataset: jobs that write use their own store or table in the shared
scratch directory (see ``sources.dataset``). Each module has a companion ``<module>_sql`` with
equivalent reference queries, and the tests compare their results.
"""
