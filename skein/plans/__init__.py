"""End-to-end jobs and queries, each a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``. Jobs
that write (topics, span tables, text lines, quarantines) write into a fresh
folder under the session's shared checkpoint folder and return what they wrote,
read back.
"""
