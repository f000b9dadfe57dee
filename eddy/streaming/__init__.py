"""Structured Streaming runners for the jobs: replays, upserts, appends, per-batch ranking."""
