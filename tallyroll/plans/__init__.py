"""Batch jobs that read and write data and can be safely restarted at any point."""
