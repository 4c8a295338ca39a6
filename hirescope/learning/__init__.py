"""Machine learning models. Each is trained on older offers and evaluated on newer ones."""
