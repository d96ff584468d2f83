"""Writers for files, partitioned Parquet and external connectors."""
