"""Readers, writers and progress tracking for safely resuming writes."""
