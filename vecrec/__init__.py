"""vecrec: embedding-based recommendation and retrieval analytics on Spark.

The package turns a raw engagement log, a profile table, an item catalogue and
embedding stores into cleaned interactions, feature vectors, trained dual
encoders, exact and inverted-file retrieval results and ranking reports.  Every
operator is a function from DataFrames to DataFrames; the jobs in ``vecrec.plans``
compose them over tables stored as Parquet.
"""

__version__ = "0.1.0"
