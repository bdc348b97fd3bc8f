"""Models that are fitted on DataFrames, saved as Parquet and applied to DataFrames."""
