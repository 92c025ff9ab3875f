"""Storage for results and intermediate data as Parquet directories on any Hadoop file system."""
