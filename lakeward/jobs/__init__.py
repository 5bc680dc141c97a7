"""Batch jobs that read their input once and write tables and logs."""
