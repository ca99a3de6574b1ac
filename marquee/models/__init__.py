"""Regression models: least squares, random forest and gradient-boosted trees."""
