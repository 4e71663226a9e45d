"""Structured Streaming jobs for incoming files, records and labels.

Each job stores its checkpoint in its output directory. Restarting with the same directory
resumes from that checkpoint without data loss or duplicates.
"""
