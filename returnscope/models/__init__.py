"""Fitting, comparing, tuning and saving return classifiers."""
