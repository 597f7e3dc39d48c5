"""Debt collection jobs: consolidate and profile overdue loans, and predict which will be collected."""
