"""Batch jobs that modify stored data: the nightly refresh stages and data corrections."""
