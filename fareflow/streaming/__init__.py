"""Structured Streaming jobs that process trips as they arrive.

Every job returns a started `StreamingQuery`. When restarted with the same checkpoint, it resumes
where it stopped, without losing or duplicating rows.
"""
