"""Shared test helpers: data builders, pure-Python reference implementations and assertions."""
