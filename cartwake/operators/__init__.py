"""Generic DataFrame transformations with no retail-specific business logic."""
