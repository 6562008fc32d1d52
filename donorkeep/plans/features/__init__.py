"""Point-in-time features, labels and modelling tables."""
