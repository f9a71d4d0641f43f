"""Row-level helpers: SQL expression builders and the exponential smoothing kernel."""
