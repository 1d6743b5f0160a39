"""Distributed training and batch inference for the dish classifier and the image-to-text model."""
