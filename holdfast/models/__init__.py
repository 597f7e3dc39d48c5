"""Binary classification with MLlib: preprocessing, training, tuning, evaluation and explainability.

Throughout this package, `target` is the 0/1 label column and `key` names the columns that identify a row.
"""
