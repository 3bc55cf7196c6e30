"""Streaming jobs that incrementally update tables as files land.

Reports can arrive days late and must not be dropped, so a watermark cannot bound the state store. Each job
keeps its state in its own table instead, usually partitioned by date, and a micro-batch reads and rewrites
only the affected dates. Batch processing is idempotent, which together with the stream's checkpoint
provides exactly-once semantics.
"""
