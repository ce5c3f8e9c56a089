"""Incremental maintenance of stored products from streams of appended entries or cell edits.

A stream-stream join would keep every entry of a hot key in one task's state indefinitely. Instead,
each micro-batch goes through the batch merge, which splits its join based on that batch's skew.
The merge is idempotent, so producer redeliveries and replays after a restart are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from warpweft.jobs.appends import IncrementalProduct
from warpweft.jobs.edits import MutableProduct
from warpweft.streaming.running import StreamConfig


def start_append_queries(
    product: IncrementalProduct, updates: DataFrame, config: StreamConfig
) -> list[StreamingQuery]:
    """Start updating a product as entries arrive for one or both operands, in any order."""
    return [config.each_batch("appends", updates, product.append)]


def start_edit_queries(
    product: MutableProduct, edits: DataFrame, config: StreamConfig
) -> list[StreamingQuery]:
    """Start updating a product as left cells are upserted or deleted, in any order."""
    return [config.each_batch("edits", edits, product.refresh)]
