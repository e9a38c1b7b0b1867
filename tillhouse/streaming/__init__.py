"""Structured Streaming jobs that read from landing folders.

Each job processes all available files and returns, or keeps running if ``every`` sets a trigger interval. Checkpoints
are stored in the lake, so a restarted job resumes where it stopped without losing or duplicating rows.
"""
