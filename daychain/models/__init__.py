"""Spark MLlib models trained on the reports."""
