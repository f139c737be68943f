"""Models trained on listings, card texts and pages."""
