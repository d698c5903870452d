"""Team-season feature engineering and playing-style clustering."""
