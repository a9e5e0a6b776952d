"""Structured Streaming jobs over export files arriving in a landing folder.

Each job reads the landing folder as a file stream (all waiting files per
micro-batch by default), keeps exactly-once progress in a checkpoint folder,
and writes per-epoch outputs that a replayed epoch overwrites, so a job
stopped at any point resumes without losing or repeating rows.
"""
