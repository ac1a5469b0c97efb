"""Keyed upsert (``MERGE INTO ... WHEN MATCHED UPDATE WHEN NOT MATCHED INSERT``) on
plain DataFrames, for table formats without ``MERGE``.

Semantics:

* a target row matches when its key equals a source key exactly; null never matches;
* a matched row takes the source's value for every update column, nulls included,
  and keeps every other column (insert-only columns stay as first written);
* target rows without a match stay as they are, repeated and null-key rows included;
  every repeated target row of a matched key is updated;
* source rows with a null key part, and source rows whose key is absent from the
  target, are appended whole.  Nothing is ever deleted.

Plan: the source is cut to one row per key (or checked for repeats).  Updated target
rows come from a left join of the target with the cut source; when the batch is small
Spark broadcasts it and the target is rewritten without being shuffled, otherwise
adaptive execution splits partitions of a skewed target key.  New rows are the
source keys that no target row holds: the target's keys are semi-joined to the cut
source and reduced to distinct keys map-side, so a key held by many target rows never
reaches one task whole and the target's key set is never aggregated in full.  When
both sides hold one row per key (processed tables) a single join does it.  Target rows
that no key of a partial batch can match take part in no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareflow.operators.clean import all_present, any_missing, dedup
from wareflow.operators.joins import split_by_keys

_MATCHED = "__source_present"
_TARGET = "__target_present"


class MergeConflictError(ValueError):
    """Raised when a target row would be matched by more than one source row."""


def source_conflicts(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that make a plain merge ambiguous: held by two or more source rows and by
    at least one target row.  Columns: the keys and ``source_rows``."""
    keys = list(keys)
    repeated = (source.where(all_present(keys)).groupBy(*keys)
                .agg(F.count(F.lit(1)).alias("source_rows"))
                .where(F.col("source_rows") > 1))
    # Probe the target's keys against the (small) repeated batch keys, so the target's
    # key set is never aggregated in full.
    held = target.where(all_present(keys)).select(*keys).join(repeated.select(*keys), keys, "left_semi").distinct()
    return repeated.join(held, keys, "left_semi")


def _prefixed(c: str) -> str:
    return f"__src_{c}"


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str] | None = None,
    source_order: Sequence[str] = (),
    on_duplicate: str = "first",
    unique_target: bool = False,
    partial: bool = False,
) -> DataFrame:
    """Merge ``source`` into ``target`` by ``keys`` and return the new target.

    ``update_columns`` defaults to every non-key target column.  ``on_duplicate``:
    ``"first"`` cuts the source to its smallest row per key by ``source_order``
    (ascending, nulls last); ``"error"`` raises :class:`MergeConflictError` when a
    target key is matched by several source rows; ``"unique"`` trusts the caller that
    source keys are unique.  ``unique_target`` declares that the target holds at most
    one row per key and no null keys, which allows a single join.  ``partial`` says that
    the source holds few of the target's keys: the other target rows are then not shuffled.
    """
    keys = list(keys)
    columns = target.columns
    if update_columns is None:
        update_columns = [c for c in columns if c not in keys]
    update_columns = list(update_columns)
    source = source.select(*columns)
    untouched = None
    if partial:
        target, untouched = split_by_keys(target, source, keys)
    merged = _merge(target, source, keys, update_columns, source_order, on_duplicate, unique_target)
    return merged if untouched is None else merged.unionByName(untouched)


def _merge(target: DataFrame, source: DataFrame, keys: list[str], update_columns: list[str],
           source_order: Sequence[str], on_duplicate: str, unique_target: bool) -> DataFrame:
    columns = target.columns
    keyed_source = source.where(all_present(keys))
    null_key_source = source.where(any_missing(keys))
    if on_duplicate == "first":
        keyed_source = dedup(keyed_source, keys, source_order)
    elif on_duplicate == "error":
        if not source_conflicts(target, keyed_source, keys).isEmpty():
            raise MergeConflictError(f"several source rows match one target row on {keys}")
    elif on_duplicate != "unique":
        raise ValueError(f"unknown on_duplicate mode: {on_duplicate!r}")

    if unique_target and set(update_columns) >= set(columns) - set(keys):
        # Nothing is left of a matched row, so the target moves once, or not at all for a small batch.
        kept = target.join(keyed_source.select(*keys), keys, "left_anti").select(*columns)
        return kept.unionByName(keyed_source).unionByName(null_key_source)
    if unique_target:
        t = target.withColumn(_TARGET, F.lit(True))
        s = keyed_source.select(*keys, *[F.col(c).alias(_prefixed(c)) for c in columns if c not in keys],
                                F.lit(True).alias(_MATCHED))
        joined = t.join(s, keys, "full_outer")
        present = F.col(_MATCHED).isNotNull()
        out = []
        for c in columns:
            if c in keys:
                out.append(F.col(c))
            elif c in update_columns:
                out.append(F.when(present, F.col(_prefixed(c))).otherwise(F.col(c)).alias(c))
            else:
                out.append(F.when(F.col(_TARGET).isNotNull(), F.col(c))
                           .otherwise(F.col(_prefixed(c))).alias(c))
        return joined.select(*out).unionByName(null_key_source)

    keyed_target = target.where(all_present(keys))
    null_key_target = target.where(any_missing(keys))
    s = keyed_source.select(*keys, *[F.col(c).alias(_prefixed(c)) for c in update_columns],
                            F.lit(True).alias(_MATCHED))
    present = F.col(_MATCHED).isNotNull()
    updated = keyed_target.join(s, keys, "left").select(*[
        F.when(present, F.col(_prefixed(c))).otherwise(F.col(c)).alias(c) if c in update_columns
        else F.col(c)
        for c in columns
    ])
    # Batch keys that some target row holds: the target's keys are probed against the
    # (deduplicated, usually small) batch, so only batch-sized data is aggregated.
    matched_keys = keyed_target.select(*keys).join(keyed_source.select(*keys), keys, "left_semi").distinct()
    inserted = keyed_source.join(matched_keys, keys, "left_anti").select(*columns)
    return (updated.unionByName(null_key_target)
            .unionByName(inserted)
            .unionByName(null_key_source))
