"""Column expressions shared by the operators."""

from loglens.functions import columns

__all__ = ["columns"]
