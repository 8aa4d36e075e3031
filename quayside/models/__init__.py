"""Models trained on the extracts. Training and scoring both run on the cluster."""
