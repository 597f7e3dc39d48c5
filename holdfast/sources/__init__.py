"""Readers, writers and shared storage for the jobs' intermediate tables."""
