"""Conversion prediction: feature coding, splits, oversampling, MLlib models, metrics and
tree attributions."""
