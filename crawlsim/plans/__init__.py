"""End-to-end jobs and the named queries over a folder of crawl tables.

Every public function of the ``*_queries`` style takes ``(spark, data_dir)``,
reads the tables it needs from ``data_dir`` and returns a DataFrame; jobs that
write place their outputs in fresh folders under the session's shared
working root (``spark.checkpoint.dir``).
"""
