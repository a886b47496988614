"""Reusable DataFrame transformations, including sheet layout, skew-resistant ordering and graph algorithms."""
