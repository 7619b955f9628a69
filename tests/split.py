"""Tables handed to a stream in parts, as if their files arrived one after the other."""

from __future__ import annotations

import os

import pyarrow.parquet as pq


def add_part(source: str, folder: str, name: str, part: int, parts: int, skew: int = 0) -> None:
    """Write part `part` of `parts` of table `name`, in its row order, to `folder`. With `skew`, every
    such row is held back and comes with the last part."""
    table = pq.read_table(os.path.join(source, f"{name}.parquet"))
    n = table.num_rows
    rows = [i for i in range(n) if (parts if skew and i % skew == 0 else 1 + i * parts // n) == part]
    out = os.path.join(folder, f"{name}.parquet")
    os.makedirs(out, exist_ok=True)
    pq.write_table(table.take(rows), os.path.join(out, f"part{part:03d}.parquet"))
