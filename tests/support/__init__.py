"""Test helpers: row builders, edge-case data generators and result assertions."""
