"""Readers and writers for the post archive, landing and delivery zones, SQL catalog and scratch tables."""
