"""Scoring, segmentation and forecasting models that complement the fixed fraud rules."""
