"""Models trained on incident data. Predictive models are evaluated against a simple baseline."""
