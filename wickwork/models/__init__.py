"""Statistical models fitted to candles and returns."""
