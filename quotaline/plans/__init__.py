"""Query functions: each takes ``(spark, data_dir, **parameters)`` and returns a DataFrame.

``data_dir`` holds the four exports as ``owners``, ``deals_meta``,
``deals_snapshot`` and ``targets`` (Parquet by default).  Queries whose job is
to maintain a table (the silver and gold builds, merges and loads) store it in
the session catalog and return the stored table.
"""
