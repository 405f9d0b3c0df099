"""Catalog analytics and entity extraction on PySpark.

``functions``  column expressions
``sources``    input definitions, API transports and SQL access
``operators``  DataFrame-to-DataFrame transformations
``stores``     persisted tables maintained by jobs
``streaming``  Structured Streaming equivalents of the batch processing
``plans``      runnable jobs, each taking ``(spark, data_dir)``
"""

__version__ = "0.2.0"
