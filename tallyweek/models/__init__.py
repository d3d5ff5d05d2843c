"""Estimates, fitted models and budget optimisation."""
