"""Array expressions whose time stays nearly in line with the array's length.

A fold that collects its steps copies them at every step, and a substring is counted out from
the start of its text. On one very long text both take time with the square of its length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_CHARS = 1000


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def in_blocks(values: Column) -> Column:
    """The array cut into about as many blocks as each block has items; short arrays are one block."""
    size = F.greatest(F.lit(64), F.ceil(F.sqrt(F.size(values)))).cast("int")
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), size), lambda at: F.slice(values, at, size))


def before_each(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """For each integer, what ``join`` (a sum or maximum) makes of 0 and all integers before it."""
    def scan(block: Column, start: Column) -> Column:
        steps = F.aggregate(block, F.array(start), lambda done, v: F.concat(done, F.array(join(F.element_at(done, -1), v))))
        return F.slice(steps, 1, F.size(block))

    def scan_all(blocks: Column) -> Column:
        starts = scan(F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda so_far, v: join(so_far, v))), F.lit(0))
        return F.flatten(F.zip_with(blocks, starts, scan))

    return bound(in_blocks(values), scan_all)


def text_slices(text: Column) -> Column:
    """The text in slices of ``SLICE_CHARS`` characters, for ``cut``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{SLICE_CHARS}}}"), F.lit(0))


def cut(slices: Column, start: Column, length: Column) -> Column:
    """``length`` characters of a sliced text from place ``start`` (from 0)."""
    first, skipped = (start / SLICE_CHARS).cast("int"), start % SLICE_CHARS
    parts = F.slice(slices, first + 1, ((skipped + length) / SLICE_CHARS).cast("int") + 1)
    return F.substring(F.array_join(parts, ""), skipped + 1, length)
