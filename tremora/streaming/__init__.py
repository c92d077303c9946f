"""Structured Streaming jobs that update tables as files arrive.

Reports can arrive months late and must still be processed, so no job drops rows by watermark.
Results are independent of micro-batch boundaries, and every job resumes from its checkpoint
without losing or duplicating rows.
"""
