"""Structured Streaming jobs.  Each job reads a stream, keeps its state in a
checkpoint and writes a table that is correct after any number of
micro-batches and restarts."""
