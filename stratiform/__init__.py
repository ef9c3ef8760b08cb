"""stratiform: stratified analysis of labelled survey tables on Spark.

The package is organised as
  sources/    readers and writers (Parquet tables, delivery files, Stata files, result folders)
  functions/  column-expression helpers (text formatting, hashing, statistics from moments)
  operators/  generic DataFrame operators (labels, dedup, ranking, profiling, reshaping,
              correlation, feature recipes, PCA, resampling, random forests)
  plans/      the study's jobs, composed from the operators
  streaming/  Structured Streaming versions of the record-keeping jobs
"""

__version__ = "0.1.0"
