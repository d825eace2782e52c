"""Streaming jobs that process files as they arrive, with the same interface as the batch jobs."""
