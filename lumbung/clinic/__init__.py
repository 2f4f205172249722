"""Hospital group jobs: visits, medical records, prescriptions and payments."""

__all__ = []
