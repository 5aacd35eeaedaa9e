"""Core exam analysis logic, implemented as DataFrame transformations."""
