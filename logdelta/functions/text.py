"""Text expressions: line cleaning, template masking, ids and Markdown escaping."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# A variable token: a maximal run of non-whitespace characters holding an ASCII
# digit.  The look-behind anchors each match at the start of a token, which
# keeps the scan linear even for long tokens without digits.
VARIABLE_TOKEN = r"(?<!\S)\S*[0-9]\S*"
MASK = "<*>"

# Error levels, matched case-sensitively as whole words of the template.
ERROR_WORDS = ("ERROR", "FATAL", "CRITICAL", "PANIC")
ERROR_PATTERN = r"(?<![\p{L}\p{N}_])(" + "|".join(ERROR_WORDS) + r")(?![\p{L}\p{N}_])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_cr(line: Column | str) -> Column:
    """Remove one trailing carriage return, nothing else."""
    c = _col(line)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.char_length(c) - 1)).otherwise(c)


def mask_template(line: Column | str) -> Column:
    """Replace every variable token by ``<*>``; whitespace and other text stay."""
    return F.regexp_replace(_col(line), VARIABLE_TOKEN, MASK)


def template_id(template: Column | str) -> Column:
    """``h:`` plus the first 32 hex digits of the SHA-256 of the template's UTF-8 bytes."""
    return F.concat(F.lit("h:"), F.substring(F.sha2(_col(template), 256), 1, 32))


# Longer than a packed template id, so both kinds can be told apart.
_AS_IS = b"\0" * 17


def pack_id(name: Column | str) -> Column:
    """A template id in 16 bytes instead of 34 characters, for steps that shuffle many of them; any other text is kept whole."""
    c = _col(name)
    return F.when(c.rlike("^h:[0-9a-f]{32}$"), F.unhex(F.substring(c, 3, 32))).otherwise(F.concat(F.lit(_AS_IS), c.cast("binary")))


def unpack_id(packed: Column | str) -> Column:
    """What ``pack_id`` was given."""
    c = _col(packed)
    text = F.substring(c, len(_AS_IS) + 1, 2**31 - 1).cast("string")
    return F.when(F.octet_length(c) == 16, F.concat(F.lit("h:"), F.lower(F.hex(c)))).otherwise(text)


def digest(value: Column | str) -> tuple[Column, Column]:
    """128 bits that stand for ``value`` in comparisons, as two numbers: they are shuffled and aggregated without moving or sorting text."""
    return F.xxhash64(_col(value)), F.xxhash64(F.lit(1), _col(value))


def error_flag(template: Column | str) -> Column:
    """True when the template holds an error level as a whole word."""
    c = _col(template)
    # Few lines hold such a word at all, and a plain search tells so much faster than the pattern.
    held = reduce(or_, [c.contains(word) for word in ERROR_WORDS])
    return held & c.rlike(ERROR_PATTERN)


# Characters that could break out of Markdown or HTML when log text is shown,
# each replaced by an inert character reference; '&' goes first so the
# references it introduces are not escaped again.
MARKDOWN_ESCAPES = (
    ("&", "&amp;"),
    ("<", "&lt;"),
    (">", "&gt;"),
    ("`", "&#96;"),
    ("|", "&#124;"),
    ("[", "&#91;"),
    ("]", "&#93;"),
    ("(", "&#40;"),
    (")", "&#41;"),
)


def escape_markdown(text: Column | str) -> Column:
    c = _col(text)
    for raw, inert in MARKDOWN_ESCAPES:
        c = F.replace(c, F.lit(raw), F.lit(inert))
    return c


def percent_text(count: Column | str, total: Column | str) -> Column:
    """``count / total`` as a percentage with one decimal, rounded half up, in exact
    integer arithmetic (no floating-point rounding surprises)."""
    n = _col(count).cast("long")
    d = _col(total).cast("long")
    tenths = F.floor((n * 2000 + d) / (d * 2)).cast("long")
    return F.when(d > 0, F.concat((tenths / 10).cast("long").cast("string"), F.lit("."), (tenths % 10).cast("string")))


def group_thousands(value: Column | str) -> Column:
    """Integer with comma thousands separators, independent of locale."""
    return F.format_number(_col(value).cast("long"), 0)
