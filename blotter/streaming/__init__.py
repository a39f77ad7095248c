"""Structured Streaming jobs that process the feed as it arrives.

A correction can apply to an incident of any age, so no job sets a watermark or drops late records.
Every job resumes from its checkpoint, and reprocessing a micro-batch is idempotent.
"""
