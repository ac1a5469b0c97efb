"""Packing documents into training sequences with a controlled mixture of sources.

Every source is a queue of tokens.  Windows of several sequences are filled from all
queues in turn, each giving its share of the window; the fraction of a token that a
queue could not give is its deficit and counts in the next window.  Since the sum of
what a queue has given by any window follows from the queue totals alone, each task
works out the place of its documents by itself: deficits carry across windows and
partitions without any task waiting for another.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareflow.llm.shared import bounded_rows, release_memory, running_offsets, slices, stored
from wareflow.llm.token_files import encoded

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, source string, "
          "tokens binary")


class Share(NamedTuple):
    """A stretch of a queue, and how it is dealt to windows.

    Tokens ``first`` to ``last`` of the queue go to the windows that fill positions
    ``origin`` to ``origin + total`` of the packed corpus.  The queue shares a quota of
    ``quota`` tokens, whose stretch begins with ``ahead`` tokens of other queues;
    ``below`` tokens belong to quotas that come earlier in each window.
    """

    first: int
    last: int
    origin: int
    total: int
    below: int
    quota: int
    ahead: int


def plan_mixture(totals: dict[str | None, int], window: int,
                 targets: dict[str | None, float] | None = None) -> dict[str | None, list[Share]]:
    """How each queue's tokens are dealt, given the queues' sizes.

    Without ``targets`` each window holds every source in the proportion of the corpus.
    With them, the sources are mixed by these weights until one runs out; the rest then
    go on in the same ratio, so that every token is used once.  A source without a
    weight has weight 1.  A queue that would give less than two tokens to a window
    shares a quota with others, which then take turns.
    """
    queues = sorted((q for q, n in totals.items() if n), key=lambda q: (-totals[q], q is None, q or ""))
    weight = {q: float(totals[q]) if targets is None else float(targets.get(q, 1.0)) for q in queues}
    if any(w <= 0 for w in weight.values()):
        raise ValueError("target weights must be positive")
    runs_out = {q: totals[q] / weight[q] for q in queues}
    plan: dict[str | None, list[Share]] = {q: [] for q in queues}
    given, origin = dict.fromkeys(queues, 0), 0
    for time in sorted(set(runs_out.values())):
        upto = {q: totals[q] if runs_out[q] <= time else min(totals[q], int(weight[q] * time)) for q in queues}
        own = {q: upto[q] - given[q] for q in queues if upto[q] > given[q]}
        total, quotas, group = sum(own.values()), [], []
        for q in own:
            group.append(q)
            if sum(own[g] for g in group) * window >= 2 * total:
                quotas.append(group)
                group = []
        if group:
            quotas = [*quotas[:-1], [*(quotas[-1] if quotas else []), *group]]
        below = 0
        for group in quotas:
            quota, ahead = sum(own[q] for q in group), 0
            for q in group:
                plan[q].append(Share(given[q], upto[q], origin, total, below, quota, ahead))
                ahead += own[q]
            below += quota
        given, origin = upto, origin + total
    return plan


def place(shares: list[Share], start: int, length: int, window: int) -> Iterator[tuple[int, int]]:
    """Positions in the packed corpus of ``length`` tokens from ``start`` of a queue, as
    (position, length) in queue order."""
    for first, last, origin, total, below, quota, ahead in shares:
        x, stop = max(start, first) - first + ahead, min(start + length, last) - first + ahead
        if x >= stop:
            continue
        windows = max(1, total // window)  # the last one also takes the remainder

        def filled(k: int) -> int:
            return total if k >= windows else k * window

        def given(k: int) -> int:
            return filled(k) * (below + quota) // total - filled(k) * below // total

        k = min(x * total // (quota * window), windows - 1)
        while given(k) > x:
            k -= 1
        while x < stop:
            while given(k + 1) <= x:
                k += 1
            n = min(stop, given(k + 1)) - x
            into = filled(k + 1) * below // total - filled(k) * below // total
            yield origin + filled(k) + into + x - given(k), n
            x += n


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, sequence_tokens: int = 2048,
         window_sequences: int = 16, source: str = "source", targets: dict[str | None, float] | None = None,
         most_sources: int = 100_000) -> DataFrame:
    """Cut all documents into pieces that fill sequences of ``sequence_tokens`` ids.

    Returns a row per piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, ``source``
    and ``tokens``, the piece's ids as little-endian unsigned 32-bit integers.  Every
    sequence but the last is full.  A null or empty text still gives the end id; a null
    source is a source of its own; an empty table gives no row.
    The driver gets one row per source, and fails beyond ``most_sources``.
    """
    window = sequence_tokens * window_sequences
    rows = stored(encoded(docs, tokenizer_file, end_id, source, lists=False), "packing-tokens")
    parts = stored(rows.groupBy("queue", "part").agg(F.sum("n_tokens").alias("total")), "packing-totals")
    totals = {r["queue"]: r["total"] for r in bounded_rows(
        parts.groupBy("queue").agg(F.sum("total").alias("total")), most_sources, "sources")}
    plan = rows.sparkSession.sparkContext.broadcast(plan_mixture(totals, window, targets))
    before = running_offsets(parts, ["queue"], "part", "total", "before").select(
        F.col("queue").alias("of_queue"), F.col("part").alias("of_part"), "before")
    placed = rows.join(before, F.col("queue").eqNullSafe(F.col("of_queue")) & (F.col("part") == F.col("of_part"))).select(
        "doc_id", "queue", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "tokens")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "tokens")):
            out: list[list] = [[], [], [], [], [], [], []]
            pieces: list[bytes] = []
            ids, queues, starts, sizes = (batch[c].to_pylist() for c in ("doc_id", "queue", "start", "n_tokens"))
            for doc_id, queue, start, size, tokens in zip(ids, queues, starts, sizes, batch["tokens"].to_pylist()):
                done = 0
                for position, length in place(plan.value[queue], start, size, window):
                    while length:
                        sequence, offset = divmod(position, sequence_tokens)
                        n = min(length, sequence_tokens - offset)
                        for column, value in zip(out, (doc_id, done, n, size, sequence, offset, queue)):
                            column.append(value)
                        pieces.append(tokens[4 * done : 4 * (done + n)])
                        done, position, length = done + n, position + n, length - n
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in out[:6]), pa.array(out[6], pa.string()),
                 pa.array(pieces, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "source", "tokens"])
        release_memory()

    return placed.mapInArrow(cut, PIECES)
