"""Batch jobs that read and write files: ingest, discovery, features, training and corrections."""
