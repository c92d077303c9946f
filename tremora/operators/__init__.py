"""Reusable DataFrame transformations designed for large and skewed inputs."""
