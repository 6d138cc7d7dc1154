"""Streaming jobs that process files from a landing directory.

Each job turns a streaming DataFrame into a ``DataStreamWriter``. Set your own checkpoint and
trigger, or pass it to :func:`tripflow.streaming.landing.run_available_now`. Spark replays the
last micro-batch after a failure, so every job is idempotent.
A checkpoint and its output must stay in sync: keep both or replace both.
"""
