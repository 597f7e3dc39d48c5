"""Collections experiments: sample sizing, validity checks, significance tests and recommendations."""
