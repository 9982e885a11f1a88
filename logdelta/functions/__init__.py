"""Column expressions shared by the operators; all stay inside the JVM."""

from .text import (
    error_flag,
    escape_markdown,
    group_thousands,
    mask_template,
    percent_text,
    strip_trailing_cr,
    template_id,
)

__all__ = [
    "error_flag",
    "escape_markdown",
    "group_thousands",
    "mask_template",
    "percent_text",
    "strip_trailing_cr",
    "template_id",
]
