"""Assess, diagnose and clean related raw tables on Spark, and model them as a star schema."""

__version__ = "0.1.0"
