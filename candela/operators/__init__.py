"""DataFrame-to-DataFrame operators over candle series."""
