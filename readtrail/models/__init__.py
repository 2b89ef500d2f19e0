"""Modelling jobs on the event log: prediction, segmentation, recommendation and causal inference."""
