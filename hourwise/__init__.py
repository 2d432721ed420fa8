"""hourwise: event-time hourly rollups of transaction streams on Apache Spark.

The library reads CSV transactions carried by a message topic or landed as files,
sums amounts per account in one-hour tumbling event-time windows under a
5-second watermark, and upserts every closed hour into a keyed report table that
stays correct across restarts and replays. The same DataFrame operators serve
batch backfills, Structured Streaming jobs and the audits around them.

Packages:
    functions   column expressions (CSV codec, message keys, time helpers)
    sources     readers for the topic, landed files and stored tables
    operators   DataFrame -> DataFrame building blocks (ingest, windows,
                arrival-order watermark, keyed report table, audits)
    streaming   the continuous report job and the topic scan
    plans       ready-made jobs over a folder of tables, one per report
"""

__version__ = "0.1.0"
