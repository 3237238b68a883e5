"""Flatten nested storefront orders into the order table."""
