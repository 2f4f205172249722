"""Reusable DataFrame operators that stay balanced under key skew."""
