"""Workflows over the layers, and one job per question that reads a folder of source tables."""
