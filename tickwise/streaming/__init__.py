"""Structured Streaming forms of vendor-line ingestion and indicator upkeep.

Both jobs keep their state as tables in a shared folder instead of in the state store:
each micro-batch writes only its own rows, under a folder named by its batch id, and
readers merge those folders. A batch that is replayed after a restart overwrites its own
folder with the same rows, and the merge picks one row per key by a total order, so the
result depends neither on batch boundaries nor on restarts.
"""
