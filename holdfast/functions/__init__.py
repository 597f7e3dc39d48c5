"""Reusable column expressions that don't trigger a shuffle on their own."""
