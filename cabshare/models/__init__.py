"""Fit, evaluate and apply the ride-sharing classifiers, and choose meeting points."""
