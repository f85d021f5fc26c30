"""Structured Streaming jobs over the order and order-line exports.

Every job records its progress in a checkpoint folder and writes through an idempotent sink, so
a stopped job started again with the same folders resumes where it stopped, without counting a
row twice or losing one. Jobs take a ``trigger`` (``{"availableNow": True}`` processes what has
arrived and stops; ``{"processingTime": "1 minute"}`` runs continuously).

None of them uses a watermark: late rows must still count, however late. Their state therefore
grows with the distinct keys seen; on a cluster run them with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""
