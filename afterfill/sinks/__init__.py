"""Writers for atomically updated Parquet tables and output files with exact file names."""
