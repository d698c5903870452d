"""Manager profiles and tactical similarity search for managers and teams."""
