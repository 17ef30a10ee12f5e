"""Structured Streaming versions of the trip enrichment, counters, deduplication and feed loads.

Each module offers the streaming transformation (a function of a streaming
DataFrame) and a starter that attaches an exactly-once sink with a checkpoint
folder, so a stopped query resumes where it left off.
"""
