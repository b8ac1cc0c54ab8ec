"""Structured Streaming jobs: receipts taken in as they arrive, costed per micro-batch."""
