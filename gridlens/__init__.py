"""gridlens: electricity-grid feed ingestion and analytics on Apache Spark.

The package turns landed feed responses (one JSON document per poll) into a
wide, schema-widening Parquet readings table, and answers the dashboard's
questions over it -- how renewable the supply is and when it is cleanest,
when demand peaks and how weekends differ, how much is imported and what runs
when solar is at zero -- per grid zone, as lazy Spark DataFrames.

Subpackages:

* ``functions``  -- Column expressions: local time, source families, rounding.
* ``sources``    -- table readers, landed-file reader, the stored readings table.
* ``operators``  -- DataFrame -> DataFrame operators (filters, profiles,
  headlines, quality checks, payload validation and decoding, merging).
* ``plans``      -- composed jobs: batch ingestion, multi-period dashboards and
  the ``(spark, data_dir)`` entry points over a folder of tables.
* ``streaming``  -- Structured Streaming ingestion with quarantine and a
  continuously maintained latest-status table.
"""

__version__ = "0.1.0"
