"""The fraud classifier: feature encoding, training, persistence, scoring and evaluation."""
