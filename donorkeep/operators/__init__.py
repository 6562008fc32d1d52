"""DataFrame-to-DataFrame operators: cleaning, features, segments, reports, splits, metrics and rules."""
