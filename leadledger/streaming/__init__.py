"""Structured Streaming jobs that update warehouse tables as files arrive.

`recent` is a watermarked aggregation that drops late rows. The other jobs must produce the same
results regardless of arrival order, so no watermark could safely evict their state. They therefore
avoid the state store and merge each micro-batch into warehouse tables instead. Micro-batches are
planned like batch jobs, including skew handling, and each write uses the batch label as an
idempotency key, so a replayed batch is applied exactly once.
"""
