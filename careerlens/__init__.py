"""careerlens: employment-history analytics on Apache Spark.

The library reads nested profile records (a person and their job history),
flattens them into one row per job and answers questions about pay and
employment with lazy DataFrame transformations that Catalyst optimises.

Subpackages:

* ``careerlens.sources``   -- readers and writers (Parquet tables, JSON Lines).
* ``careerlens.functions`` -- reusable column expressions (years, orders, text).
* ``careerlens.operators`` -- DataFrame -> DataFrame analytics.
* ``careerlens.plans``     -- whole jobs that compose operators over stored tables.
* ``careerlens.streaming`` -- Structured Streaming jobs over the line intake.
"""

__version__ = "0.1.0"
