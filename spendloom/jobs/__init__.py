"""Batch jobs: entry points that run the analyses and write their tables to an output folder."""
