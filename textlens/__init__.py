"""textlens: lexicon-based text analytics over question-and-answer tables on Spark.

The package is organised as:

* ``sources``   – readers for the raw export (Parquet or CSV) and the word lexicons;
* ``functions`` – column expressions (token pattern, therapist key, label merging);
* ``operators`` – DataFrame → DataFrame building blocks (cleaning, lexicon scoring,
  features, ranking, statistics, clustering, classification, topic models);
* ``plans``     – the named analyses, each a function ``(spark, data_dir) -> DataFrame``;
* ``streaming`` – incremental versions of two reports over a stream of answer rows.
"""

__version__ = "0.1.0"
