"""Risk tiers and interventions from the score feed."""
