"""Spark jobs that turn a ledger's update feed into tested analytics tables."""
