"""Idempotent batch jobs. Each reads from input directories and publishes its tables atomically."""
