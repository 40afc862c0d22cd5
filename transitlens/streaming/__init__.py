"""Structured Streaming jobs: feed ingest, on-time rates and the visit table.

All jobs write through ``foreachBatch`` with writes that are idempotent per
micro-batch, so the at-least-once replay of a batch after a failure neither
loses nor doubles rows, and a restart resumes from the checkpoint.
"""
