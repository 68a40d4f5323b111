"""feedlens: Spark-native analytics for short social posts.

The same DataFrame operators serve batch tables and Structured Streaming
queries: JSON post records from a topic are validated and parsed, filtered by
keyword or hashtag, de-duplicated and aggregated into hourly, daily and
per-user reports; a labelled corpus feeds dashboard reports, exact samples and
a Spark ML sentiment model whose predictions are applied to live and archived
posts.

Subpackages:

* ``sources``   - table readers, topic/file stream sources, corpus CSV I/O
* ``functions`` - column expressions (post decoding, text, time buckets)
* ``operators`` - reusable DataFrame operators (dedup, top-k, sampling, graph,
  sentiment model)
* ``plans``     - the named reports, each a function of (spark, base path)
* ``streaming`` - named, restartable streaming jobs and idempotent sinks
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
