"""Readers, decoders and sinks of the candle tables."""
