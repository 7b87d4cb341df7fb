"""Feature encoding and the gradient-boosted tree model that predicts value per click."""
