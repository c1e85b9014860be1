"""Readers that turn raw tables into typed, validated DataFrames.

Each scan that can meet malformed input returns the valid rows and, through a
companion function, the rejected rows with a reason, so nothing is dropped
silently.
"""
