"""Generic DataFrame transformations, independent of the policy, loan and interview domains."""
