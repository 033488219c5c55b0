"""Feature encoding, training, scoring and explanations for the boosted-tree model."""
