"""Spark jobs that turn printed public-finance statements into tidy, audited tables."""

__version__ = "0.1.0"
