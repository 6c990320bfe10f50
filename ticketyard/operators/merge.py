"""Upsert of a keyed table without a transactional table format.

The target meets the source in a left join on the match columns (NULL equals
NULL), and the source meets the target's match columns in an anti-join:

* a target row with a matching source row takes the source's values and the
  new stamp, and keeps its surrogate key;
* other target rows pass unchanged;
* source rows without a match become new rows, numbered after the target's
  largest key.

The source must hold at most one row per match tuple; callers reduce it first.
When the stamp itself is a match column, only rows stamped alike match.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .dimensions import STAMP, max_key, timestamp_literal
from .keys import assign_keys

_S = "_src_"
_MATCHED = "_src_present"


def upsert(target: DataFrame, source: DataFrame, key: str, match: Sequence[str], values: Sequence[str],
           load_ts: str | dt.datetime, start: int | None = None) -> DataFrame:
    """Merge ``source`` into ``target`` on ``match``; returns the whole merged table.

    New rows get keys in ascending order of (match, values), NULL first,
    from ``start`` (by default one past the target's largest key; pass it when
    ``target`` is only the part of a table the source can match).
    """
    stamp_matched = STAMP in match
    columns = [key, *match, *values] + ([] if stamp_matched else [STAMP])
    src = source.select(*[F.col(c).alias(_S + c) for c in (*match, *values)], F.lit(True).alias(_MATCHED))
    stamp = timestamp_literal(load_ts)
    hit = F.col(_MATCHED).isNotNull()

    def on(left: DataFrame, right: DataFrame, prefix: str):
        cond = None
        for c in match:
            term = left[c].eqNullSafe(right[prefix + c])
            cond = term if cond is None else cond & term
        return cond

    # target rows, updated where the source matches (the source is unique per match tuple)
    kept = target.select(*columns).join(src, on(target, src, _S), "left").select(
        F.col(key),
        *[F.col(c) for c in match],
        *[F.when(hit, F.col(_S + c)).otherwise(F.col(c)).alias(c) for c in values],
        *([] if stamp_matched else [F.when(hit, stamp).otherwise(F.col(STAMP)).alias(STAMP)]),
    )
    # source rows the target lacks; only the target's match columns are shuffled for this
    have = target.select(*[F.col(c).alias("_t_" + c) for c in match])
    src_rows = source.select(*match, *values)
    fresh = src_rows.join(have, on(src_rows, have, "_t_"), "left_anti").withColumn(STAMP, stamp)
    start = max_key(target, key) + 1 if start is None else start
    inserted = assign_keys(fresh, key, [F.col(c).asc_nulls_first() for c in (*match, *values)], start=start)
    return kept.unionByName(inserted.select(*columns))
