"""Machine learning models trained on the inventory history and applied with Spark."""
