"""Nearest neighbours by inner product with randomly rotated one-bit codes.

A vector is rotated at random and kept as the signs of its components, with its length
and how well the signs agree with it.  From these a query estimates its inner product
with the vector and bounds the error; only vectors whose bound reaches the best
found so far are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wareflow.llm.shared import stored

CODES = "vec_id long, size int, vector array<double>, code binary, length double, agreement double"


def rotation(size: int, seed: int = 7) -> np.ndarray:
    """A random rotation of ``size`` dimensions, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def _matrix(lists: pa.Array, size: int) -> np.ndarray:
    return np.asarray(lists.combine_chunks().flatten() if isinstance(lists, pa.ChunkedArray) else lists.flatten(),
                      np.float64).reshape(-1, size)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["size"].to_numpy()
        for size in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == size))
            vectors = _matrix(rows["vector"], int(size))
            # Dividing by the largest component first keeps very long vectors finite.
            scale = np.abs(vectors).max(axis=1)
            length = np.sqrt(((vectors / scale[:, None]) ** 2).sum(axis=1)) * scale
            turned = (vectors / scale[:, None]) @ rotation(int(size)) / (length / scale)[:, None]
            code = [c.tobytes() for c in np.packbits(turned > 0, axis=1)]
            yield pa.RecordBatch.from_arrays(
                [rows["vec_id"], rows["size"], rows["vector"], pa.array(code, pa.binary()), pa.array(length),
                 pa.array(np.abs(turned).sum(axis=1) / np.sqrt(size))],
                ["vec_id", "size", "vector", "code", "length", "agreement"])


def vector_codes(vectors: DataFrame) -> DataFrame:
    """The index: every usable row of ``vectors`` (``vec_id``, ``embedding``) with its
    code.  Vectors that are null, empty or zero, or hold a null, infinite or undefined
    component, are left out."""
    doubles = F.col("embedding").cast("array<double>")
    finite = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists(doubles, lambda x: x != 0)
    return vectors.where(usable).select(
        F.col("vec_id").cast("long"), F.size("embedding").alias("size"), doubles.alias("vector")).mapInArrow(_encode, CODES)


def _search(nearest: int, sureness: float):
    """The nearest candidates of each query among one block of vectors."""
    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        if not len(queries) or not len(block):
            return empty
        size = queries["size"][0].as_py()
        asked, known = _matrix(queries["vector"], size), _matrix(block["vector"], size)
        ids = block["vec_id"].to_numpy()
        packed = np.frombuffer(b"".join(block["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
        signs = (np.unpackbits(packed, axis=1, count=size).astype(np.float32) * 2 - 1) / np.float32(np.sqrt(size))
        length, agreement = block["length"].to_numpy(), block["agreement"].to_numpy()
        weight = length / agreement
        spread = length * np.sqrt(np.maximum(1 - agreement**2, 0)) / agreement * (sureness / np.sqrt(max(size - 1, 1)))
        turned, norms = (asked @ rotation(size)).astype(np.float32), queries["length"].to_numpy()
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for i, query_id in enumerate(queries["vec_id"].to_pylist()):
            guess = (signs @ turned[i]) * weight
            guess[ids == query_id] = -np.inf
            bound = guess + spread * norms[i]
            first = np.argpartition(-guess, min(nearest, len(ids) - 1))[: nearest]
            sure = np.sort((known[first] * asked[i]).sum(axis=1)[ids[first] != query_id])
            least = sure[0] if len(sure) == nearest else -np.inf
            chosen = np.flatnonzero((bound >= least) | np.isin(np.arange(len(ids)), first))
            chosen = chosen[ids[chosen] != query_id]
            scores = (known[chosen] * asked[i]).sum(axis=1)
            best = np.lexsort((ids[chosen], -scores))[:nearest]
            out.append((np.full(len(best), query_id), ids[chosen][best], scores[best]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))
    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, nearest: int = 20, sureness: float = 4.0,
                    query_block: int = 2048, vector_block: int = 16384) -> DataFrame:
    """The ``nearest`` vectors of each row where ``is_query`` holds, by inner product.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in
    double precision; ties go to the smaller ``vec_id``.  A query is no candidate of its
    own, and meets only vectors with as many components; with fewer candidates all are
    returned.  ``sureness`` is the number of standard errors that a bound allows for.

    Queries and vectors are dealt to blocks of bounded size, and each pair of blocks is
    searched by one task, so neither side has to fit in memory.  Needs unique ``vec_id``.
    """
    codes = stored(vector_codes(vectors), "vector-codes")
    asked = codes.join(vectors.where(is_query).select(F.col("vec_id").cast("long")), "vec_id", "left_semi")
    query_blocks, vector_blocks = (-(-n // most) or 1 for n, most in ((asked.count(), query_block), (codes.count(), vector_block)))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))))

    cell = ["size", "query_block", "vector_block"]
    asked = asked.select("vec_id", "size", "vector", "length").toDF("vec_id", "size", "vector", "length")
    left = dealt(asked, "query_block", query_blocks, "vector_block", vector_blocks)
    right = dealt(codes, "vector_block", vector_blocks, "query_block", query_blocks)
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(
        _search(nearest, sureness), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select(
        "query_id", "rank", "vec_id", "score")
