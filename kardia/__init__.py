"""kardia: binary classification on large, imbalanced survey tables, on Spark.

The package loads and profiles survey answers, cleans and encodes them, makes
exact, seeded and partition-independent splits and balanced samples, fits and
tunes logistic regression, linear SVM, random forest and k-nearest-neighbour
classifiers, and evaluates and explains stored or fresh model runs.  Every
result is an ordinary Spark DataFrame.

Layout:
  sources/    readers and writers: Parquet tables, raw CSV lines, CSV reports
  functions/  column expressions: seeded hashing, text normalisation, safe division
  operators/  DataFrame -> DataFrame building blocks (dedup, encode, sample, metrics, ...)
  plans/      named jobs that read the survey tables and return one DataFrame each
  streaming/  Structured Streaming jobs over arriving survey rows and scores
"""

__version__ = "0.1.0"
