"""Model training and scoring queries."""
