"""University jobs: enrolments, grades, tuition and curriculum."""

__all__ = []
