"""Composed jobs: extraction, transform, daily load and dashboard reports."""
