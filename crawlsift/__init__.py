"""crawlsift: web-crawl text ingestion, language routing and near-duplicate removal on Spark.

The package is a set of DataFrame -> DataFrame operators (``operators``), column
expressions and small per-row helpers (``functions``), table and file sources and
sinks (``sources``), Structured Streaming jobs (``streaming``) and ready-made jobs
that read named tables from a folder (``plans``).
"""

__version__ = "0.1.0"
