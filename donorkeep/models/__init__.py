"""Feature encoding, MLlib classifiers and their training protocol, and model explanations."""
