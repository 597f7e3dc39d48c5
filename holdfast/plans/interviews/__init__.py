"""Spoken interviews: transcript cleaning, final answer selection and session summaries."""
