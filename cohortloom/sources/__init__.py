"""File and warehouse readers, and Parquet tables for job output."""
