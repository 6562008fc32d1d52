"""Model evaluation from logged predictions and saved metric files."""
