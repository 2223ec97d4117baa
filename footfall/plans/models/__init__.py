"""User and traffic models, trained on historical data and evaluated on the final week."""
