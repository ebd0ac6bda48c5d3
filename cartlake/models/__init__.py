"""Distributed training and inference for prediction, forecasting, recommendation and clustering."""
