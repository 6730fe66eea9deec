"""Domain-independent Spark utilities for skew handling, ordering and shared storage."""
