"""Batch jobs that write tables, exports, rejected records and run reports to the warehouse.

Entry points take ``(spark, data_dir, output_dir)`` and return their main result, read back from
storage. If ``output_dir`` is omitted, they write to a new directory under ``spark.checkpoint.dir``.
"""
