"""Scalar and aggregate column expressions shared by the operators."""
