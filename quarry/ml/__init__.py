"""Machine learning on MLlib: keyed splits, feature stages, tuning and metrics as DataFrames."""
