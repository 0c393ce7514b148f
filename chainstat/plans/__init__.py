"""Warehouse layers as pure DataFrame -> DataFrame functions."""
