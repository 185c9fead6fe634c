"""Models trained on the logs. Fitting and scoring both run on the cluster."""
