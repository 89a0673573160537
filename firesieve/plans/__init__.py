"""Jobs and named reports over the stored tables.

Every public function here takes ``(spark, data_dir)``, where ``data_dir`` is a
folder holding the tables as ``<name>.parquet``, and returns the report as a
DataFrame; functions ending in ``_job`` also have a ``run_*`` form that writes
their sinks.  Parameters default to the detector's settings and can be passed
as keywords.
"""
