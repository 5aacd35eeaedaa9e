"""Readers, writers and schema definitions for all stored data."""
