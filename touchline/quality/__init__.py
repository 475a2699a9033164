"""Data quality: input profiling, integrity checks on the stored model, and duplicate club detection."""
