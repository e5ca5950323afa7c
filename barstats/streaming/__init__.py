"""Incremental landing and streaming builds over a folder of delivered files.

The source is a folder into which delivered kline files arrive (each line still text,
with its file's header line); Structured Streaming reads new files in arrival order.
Landing writes through Spark's exactly-once file sink.  The stateful builds use
``foreachBatch``: every output of a micro-batch goes to that batch's own ``batch_id``
partition, and state from earlier batches is read with ``batch_id`` below the current
one, so a batch replayed after a restart recomputes and replaces exactly its own
partition and nothing is lost or counted twice.
"""
