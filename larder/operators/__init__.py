"""Domain-agnostic algorithms implemented as DataFrame transformations."""
