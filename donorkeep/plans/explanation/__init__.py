"""Model explainability and scoring with saved forest models."""
