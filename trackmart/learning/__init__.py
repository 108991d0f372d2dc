"""Clustering, regression, classification and recommendation models trained on the catalogue."""
