"""Prediction and segmentation models trained on the fact table."""
