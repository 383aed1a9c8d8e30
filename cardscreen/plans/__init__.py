"""Idempotent batch jobs that load and maintain a warehouse."""
