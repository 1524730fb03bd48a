"""DataFrame operators that work on many time series at once."""
