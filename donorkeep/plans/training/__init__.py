"""Train/test splitting, feature encoding and model training."""
