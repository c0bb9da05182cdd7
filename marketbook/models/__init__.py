"""Models fitted to market data. Row-level processing runs in Spark; only coefficients and counts are collected."""
