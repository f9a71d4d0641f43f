"""Data sources and sinks: Parquet inputs, CSV zones, transactional tables and databases."""
