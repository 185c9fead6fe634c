"""Idempotent batch jobs that write to the stores."""
