"""End-to-end jobs. Each public job takes ``(spark, data_dir, ...)`` and
returns a DataFrame; the transformation it applies is a separate function of
DataFrames so it can be reused on any input of the same shape."""
