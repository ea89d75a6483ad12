"""Models trained on warehouse data.

Each predictive job trains only on data before its cutoff, scores the later data, and writes its
holdout evaluation metrics to a table in the audit layer.
"""
