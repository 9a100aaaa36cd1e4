"""Market analysis logic, implemented as DataFrame transformations."""
