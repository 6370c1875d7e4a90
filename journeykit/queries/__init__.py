"""Built-in queries over a directory of e-commerce tables (see ``sources.catalog``).

Every query is a function ``(spark, data_dir) -> DataFrame``. Queries that write data also accept
an ``output`` directory, which defaults to scratch space kept for the lifetime of the application.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL that is not tuned for
scale. The tests validate the queries against these reference statements.
"""
