"""DataFrame operators for profiling, cleaning, encoding, splitting and scoring tables."""
