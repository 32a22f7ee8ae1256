"""End-to-end jobs over a folder of the site's Parquet tables.

Each job is a function ``job(spark, root)`` returning a lazy DataFrame; ``root`` is
the folder holding ``<table>.parquet``. Modules also keep, beside a job, the SQL
that states the same result over views named after the tables (used in tests).
"""
