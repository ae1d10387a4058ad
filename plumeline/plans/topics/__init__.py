"""Batch jobs that decode, repair and audit the message topics."""
