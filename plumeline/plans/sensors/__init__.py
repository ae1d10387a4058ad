"""Monitoring location metadata and sensor health checks."""
