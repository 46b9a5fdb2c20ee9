"""Clustering, prediction and forecasting models. All training and scoring runs in Spark."""
