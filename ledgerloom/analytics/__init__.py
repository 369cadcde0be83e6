"""Reports, graph analytics and ML scoring built on the data models."""
