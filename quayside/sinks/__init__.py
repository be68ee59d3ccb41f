"""Output sinks: published tables, append-only logs and per-file Parquet."""
