"""Batch jobs that read one lake layer, write the next and report row counts."""
