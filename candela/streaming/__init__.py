"""Structured Streaming ingest of live candles and the day upsert."""
