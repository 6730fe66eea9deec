"""Reusable DataFrame transformations for pipeline runs and reports."""
