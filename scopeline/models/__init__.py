"""Statistical models for imputation, reconciliation and forecasting.

Supervised models are trained on earlier years only and hold out the latest as a ``test`` split,
so their accuracy can be evaluated directly from their output.
"""
