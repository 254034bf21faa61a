"""Readers and writers for the purchase-log tables."""
