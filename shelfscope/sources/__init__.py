"""Readers and writers for the stored layers."""
