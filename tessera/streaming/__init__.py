"""Structured Streaming jobs and restart-safe batch outputs.

Streams read the log, text or weather tables as file streams; progress lives
in each query's checkpoint folder, so a stopped query resumes where it left
off. Outputs are written per micro-batch into append-only folders with a
commit marker written last (see :mod:`tessera.streaming.batches`), so a batch
replayed after a failure never shows twice and nothing is ever deleted.
"""
