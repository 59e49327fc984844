"""Bitmaps of a fixed size, gathered from distributed cell numbers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PIECE_BITS = 1 << 18


def gather_bitmap(cells: DataFrame, bits: int) -> np.ndarray:
    """The set of ``cell`` values (0 to ``bits`` - 1) as packed bytes.

    The cells are packed by Spark in pieces of 262,144, so no task holds more than one piece's
    distinct cells, and the driver receives ``bits / 8`` bytes at most, however many rows there are.
    """

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        marks = np.zeros(_PIECE_BITS, dtype=bool)
        marks[rows["bit"].to_numpy()] = True
        return pd.DataFrame({"piece": [key[0]], "packed": [np.packbits(marks, bitorder="little").tobytes()]})

    pieces = (
        cells.select(
            F.shiftrightunsigned("cell", 18).cast("bigint").alias("piece"),
            F.col("cell").bitwiseAND(_PIECE_BITS - 1).cast("int").alias("bit"),
        )
        .distinct()
        .groupBy("piece")
        .applyInPandas(pack, "piece bigint, packed binary")
    )
    out = np.zeros(-(-bits // _PIECE_BITS) * _PIECE_BITS // 8, dtype=np.uint8)
    for row in pieces.collect():
        start = row["piece"] * _PIECE_BITS // 8
        out[start : start + _PIECE_BITS // 8] = np.frombuffer(row["packed"], dtype=np.uint8)
    return out


def marked(bitmap: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Whether each cell is set."""
    return (bitmap[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1
