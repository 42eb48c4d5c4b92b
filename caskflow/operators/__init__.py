"""Generic distributed operators over DataFrames: quantiles, ranking, data quality,
profiling and statistical inference."""
