"""Structured Streaming jobs for the live feed and incoming raw files.

Each ``start_*`` function returns its running queries. Every job checkpoints its progress and state under
its output folder, so a restarted job resumes without losing or duplicating rows.
"""
