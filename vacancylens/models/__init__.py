"""Machine learning and approximate methods for job market analyses that rules cannot cover."""
