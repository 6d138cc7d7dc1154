"""Idempotent batch jobs. Each reads, transforms, writes and verifies its data."""
