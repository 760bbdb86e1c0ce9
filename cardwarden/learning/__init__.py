"""Machine learning models that complement rule-based fraud detection."""
