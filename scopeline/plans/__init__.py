"""Batch jobs that orchestrate the load, merge, analysis and publish steps."""
