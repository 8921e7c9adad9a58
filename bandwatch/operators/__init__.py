"""DataFrame-to-DataFrame steps: readings, windows, bands, quality checks and per-sensor analytics."""
