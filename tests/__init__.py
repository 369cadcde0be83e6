"""Test suite for ledgerloom."""
