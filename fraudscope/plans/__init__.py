"""Jobs over a folder of job-board tables.

Every job is a function ``(spark, base_dir) -> DataFrame`` that reads the
tables it needs from ``base_dir`` (one ``<table>.parquet`` per table) with
their declared schemas and composes operators. Jobs that write tables, fitted
encodings or models keep them under the shared checkpoint folder (see
``fraudscope.session``), keyed by the input folder, and return what they wrote.
"""
