"""Reusable DataFrame transformations that remain exact and parallel under heavy key skew."""
