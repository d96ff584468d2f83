"""Pipelines and models composed from the operators."""
