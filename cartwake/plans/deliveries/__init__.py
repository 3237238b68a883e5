"""Delivery reports combining storefront, warehouse and carrier data, and the pipelines that rebuild them."""
