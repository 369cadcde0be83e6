"""Jobs that materialize the models and keep them up to date."""
