"""Structured Streaming jobs: keyed upserts of raw pulls, drop-file loading and pull health.

Every sink is a ``foreachBatch`` function that is idempotent per batch id:
per-batch outputs are written to their own ``batch_id=`` partition with
dynamic overwrite, and keyed tables are merged with "latest pull wins" (or
"stored key wins"), so replaying a batch after a failure changes nothing.
Progress lives in the checkpoint location; a restarted query resumes there.
"""
