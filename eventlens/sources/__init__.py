"""Typed readers and parsers for the raw inputs."""
