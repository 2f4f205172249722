"""Manufacturing jobs: material planning and consumption, production, quality and purchasing."""

__all__ = []
