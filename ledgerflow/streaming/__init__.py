"""Structured Streaming jobs: feed ingest, continuous alerts, window statistics and replication.

Every job writes through ``foreachBatch`` or a file sink with a checkpoint, and every write of a
micro-batch lands in a folder named for its batch id, so a batch replayed after a failure replaces
its own output instead of adding to it.
"""
