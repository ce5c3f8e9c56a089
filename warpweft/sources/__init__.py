"""Matrix readers and writers for text files, partial products and Parquet tables."""
