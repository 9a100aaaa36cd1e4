"""Batch jobs that write data. Each returns a report and is safe to rerun after an interruption."""
