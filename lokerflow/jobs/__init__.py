"""Ready-made jobs over a folder of Parquet tables, one function per result."""
