"""Helpers for building small test inputs and comparing results."""
