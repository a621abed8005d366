"""Fit continuous distributions to samples of any size, then evaluate and sample from the fits."""
