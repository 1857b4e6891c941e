"""Reusable DataFrame transformations with no hard-coded paths or dates."""
