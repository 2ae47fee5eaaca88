"""Batch jobs: loads, analytical queries, audits, repairs and migrations."""
