"""Prediction, segmentation and topic models built with Spark ML and DataFrame aggregations."""
