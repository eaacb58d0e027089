"""vaultline: customer, document and usage analytics for a retail bank, on Spark.

Every query is a DataFrame in and a DataFrame out; nothing passes through the
Spark driver beyond scalars and query plans. Subpackages:

- ``sources``   declared raw schemas, raw table reads, the run store for written tables
- ``functions`` column expressions (cleaning, redaction, extraction, tokens, HTML, JSON)
- ``operators`` reusable DataFrame operators (newest version per key, top-n per key,
                BM25 retrieval, exact and approximate nearest neighbours, data tests)
- ``plans``     the named queries, one function ``(spark, raw_dir)`` each
- ``streaming`` Structured Streaming forms of the incremental jobs
"""

__version__ = "0.1.0"
