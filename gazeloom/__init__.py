"""Ingest, validate and analyse raw looking-time data from labs with Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers, ``plans`` batch jobs and ``streaming`` streaming jobs.
"""

__version__ = "0.1.0"
