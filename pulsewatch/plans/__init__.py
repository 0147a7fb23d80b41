"""Ready-made jobs over a folder of log tables.

Each job is a function ``(spark, base_dir)`` that reads the tables it needs
from ``base_dir`` (``beat_log.parquet``, ``status_log.parquet``,
``start_marks.parquet``) and returns its result as a DataFrame.  Jobs that
write tables or run streams put their output under the session's
``spark.checkpoint.dir`` and return what they wrote, read back.
"""
