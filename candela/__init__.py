"""candela: a PySpark engine for market candle (OHLCV) time series.

It reads stored candles, landed history-API pages and landed live-stream
frames, keeps day-partitioned candle tables free of duplicates, reports missing,
stale and incomplete days, and computes moving averages, momentum, MACD and
directional-movement indicators for many series at once.

Subpackages:

* ``functions``  column expressions (intervals, day arithmetic, JSON fields) and
  the numeric kernels of exponential smoothing;
* ``sources``    table readers, decoders of pages and frames, file listings,
  the watchlist and the day-partitioned sinks;
* ``operators``  series cleaning, indicators, the feature pipeline, quality
  checks, resampling and reconciliation;
* ``plans``      work-finding and the batch jobs (backfill, feature catch-up,
  refresh, rebuild, quality report) as functions of ``(spark, data_dir)``;
* ``streaming``  Structured Streaming ingest and the day upsert.
"""

__version__ = "0.1.0"
