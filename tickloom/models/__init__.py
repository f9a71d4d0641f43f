"""Classifiers for the direction of the next close, and the experiments that compare them."""
