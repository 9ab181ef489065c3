"""Jobs and reports, grouped by domain.

Each subpackage exports entry points of the form ``job(spark, data_dir)``, which read the landing
tables in ``data_dir`` and return their result. Jobs that write data accept an ``output`` folder,
which defaults to a new folder under ``spark.checkpoint.dir``.
"""
