"""Structured Streaming versions of the jobs: tables kept current as raw rows arrive.

Every sink is a ``foreachBatch`` writer into a versioned table whose snapshots are tagged with
the micro-batch id, so a batch replayed after a restart (same checkpoint) is recognised and not
applied twice: the stream is exactly-once end to end.
"""
