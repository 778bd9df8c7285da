"""Warehouse business logic as DataFrame plans: cleansers, dimensions, facts and constraints."""
