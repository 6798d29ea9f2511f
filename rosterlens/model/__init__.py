"""Sampling, feature scaling, training and evaluation for the attrition classifier."""
