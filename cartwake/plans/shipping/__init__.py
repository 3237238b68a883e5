"""Pipelines that clean carrier exports and load them into the shipment table."""
