"""Find where a pattern matches, with DataFrame functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def match_pieces(
    text: Column,
    pattern: str | Column,
    keep: Callable[[Column], Column] = lambda match: match.isNotNull(),
    note: Callable[[Column], Column] = lambda match: F.lit(None).cast("string"),
) -> Column:
    """array<struct<gap int, size int, kept boolean, note string>>: what the text consists of.

    Each entry is a match, with the characters between it and the one before,
    whether ``keep`` holds for it and what ``note`` takes from it. Splitting a text at its matches gives the gaps, so that positions follow
    by adding up. The array is null where nothing matches.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    pieces = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda gap, match: F.struct(
            F.length(gap).alias("gap"), F.length(match).alias("size"), keep(match).alias("kept"), note(match).alias("note")
        ),
    )
    return F.when(F.regexp_like(text, pattern), pieces)


def match_spans(pieces: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, start, end, note) of the kept matches; ``pieces`` has the keys and ``pieces``.

    The keys identify a text and a pattern. Positions count code points from
    0, the end is exclusive.
    """
    rows = pieces.select(*keys, F.posexplode("pieces").alias("nth", "piece"))
    before = Window.partitionBy(*keys).orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("piece.gap") + F.coalesce("piece.size", F.lit(0))).over(before)
    return (
        rows.withColumn("end", end)
        .where("piece.kept")
        .select(*keys, (F.col("end") - F.col("piece.size")).alias("start"), "end", F.col("piece.note").alias("note"))
    )
