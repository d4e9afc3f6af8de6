"""Structured Streaming jobs that incrementally update a lake's tables.

Each job converges to the same rows as its batch counterpart, regardless of arrival order, batch
boundaries or restarts. Late data is never dropped, so there are no watermarks. Inherently small
state lives in Spark's state store, while state that grows with the data lives in journals, to
which micro-batches only append.
"""
