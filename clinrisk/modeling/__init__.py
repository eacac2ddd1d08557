"""Fitted preprocessing, MLlib models and the saved scoring bundle."""
