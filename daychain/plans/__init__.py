"""End-to-end batch jobs: read an input, apply operators, write output directories.

A single job fails if its output already exists. A workflow chains several jobs and can be rerun
after an interruption, resuming from the first incomplete stage.
"""
