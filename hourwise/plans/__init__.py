"""Ready-made jobs over a folder of tables: one function per report or audit.

Each function takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet`` datasets, and returns a DataFrame. Jobs that write (report
runs, quarantine tables, stream checkpoints) write below the session's
``spark.checkpoint.dir`` in a fresh folder per call and never modify the input
tables.
"""
