"""Jobs for an online shop that ships from multiple warehouses."""

__all__ = []
