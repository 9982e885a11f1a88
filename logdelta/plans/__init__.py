"""Composed jobs: the whole comparison over a folder of input tables, and the
reports built on top of it."""

from .context import RunDiff

__all__ = ["RunDiff"]
