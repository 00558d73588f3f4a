"""Structured Streaming versions of the jobs.

Uploads can arrive weeks late, so no watermarks are used and late data is never dropped. Each job
stores its checkpoint in its output directory and resumes from it on restart.
"""
