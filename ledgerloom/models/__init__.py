"""Table models, defined as DataFrame transformations."""
