"""Keep expensive parsing to one evaluation per row.

Catalyst pushes a filter through a deterministic projection by substituting the projected
expressions into the condition. When the projection parses a line (a regex split, `from_xml`)
and the filter tests many parsed fields, the parser is inlined once per field reference. Emitting
the parsed columns through a one-element generator keeps such filters above the parse: a filter
on generated columns cannot move below the generator, so each line is parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_once(df: DataFrame, *cols: Column) -> DataFrame:
    """Select `cols` (named columns) so that later filters do not re-evaluate their inputs."""
    return df.select(F.inline(F.array(F.struct(*cols))))
