"""Machine learning models trained on the warehouse's source tables.

Predictive models train only on rows before a cutoff date and return predictions for the rest
alongside the actual values, so every run also serves as a holdout evaluation.
"""
