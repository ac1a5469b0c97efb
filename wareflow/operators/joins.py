"""The three equi-joins of the sales model, and a split that spares joins most of a large table.

The joins are plain DataFrame joins on equality, so a null key never matches and Catalyst
chooses the algorithm: a broadcast hash join when one side's estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` (the fixed-size product lines), otherwise a
sort-merge join whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_ATTRIBUTES = ("customerNumber", "orderDate", "requiredDate", "shippedDate", "status", "comments")


def lines_with_order_date(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Each line paired with every order of its number, carrying the order's date;
    lines without an order drop out.  The line's own ``orderDate`` is discarded."""
    o = orders.select("orderNumber", "orderDate")
    l = lines.drop("orderDate")
    return l.join(o, "orderNumber", "inner").select(
        "orderNumber", "productCode", "quantityOrdered", "priceEach", "orderLineNumber", "orderDate")


def lines_with_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Each line with its order's customer, dates, status and comments; lines without
    an order keep nulls there; orders without lines give no row."""
    o = orders.select("orderNumber", *ORDER_ATTRIBUTES)
    extra = [c for c in ("totalPrices",) if c in lines.columns]
    l = lines.select("orderNumber", "productCode", "orderLineNumber", "quantityOrdered", "priceEach", *extra)
    return l.join(o, "orderNumber", "left").select(
        "orderNumber", "orderLineNumber", "customerNumber", "productCode", "orderDate", "requiredDate",
        "shippedDate", "status", "comments", "quantityOrdered", "priceEach", *extra)


def products_with_line(products: DataFrame, product_lines: DataFrame) -> DataFrame:
    """Each product with the ``textDescription`` of every product line whose name
    equals its own exactly, as ``textDescriptionProductLine``; null when none does."""
    pl = product_lines.select("productLine", F.col("textDescription").alias("textDescriptionProductLine"))
    cols = products.columns
    return products.join(pl, "productLine", "left").select(*cols, "textDescriptionProductLine")


# Key hashes share this many words of 64 bits, so what is broadcast stays small for any number of keys.
FILTER_WORDS = 1 << 20


def split_by_keys(df: DataFrame, batch: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose key may occur in ``batch``, and those whose key does not.

    A table too large for a broadcast that meets a batch also too large for one would be
    shuffled whole; after this split only the first part is, which a batch of few keys keeps
    small.  It may hold some rows without a match, so join it as usual.  Reads ``df`` twice."""
    if df.select(*keys).dtypes != batch.select(*keys).dtypes:
        return df, df.limit(0)  # equal values of different types have different hashes
    key = F.xxhash64(*keys)
    word = key.bitwiseAND(F.lit(FILTER_WORDS - 1))
    bit = F.shiftrightunsigned(key, 58).cast("int")
    bits = (batch.select(word.alias("__word"), bit.alias("__bit")).groupBy("__word")
            .agg(F.bit_or(F.expr("shiftleft(1L, __bit)")).alias("__bits")))
    marked = df.withColumn("__word", word).join(F.broadcast(bits), "__word", "left")
    held = F.coalesce(F.getbit("__bits", bit), F.lit(0)) == 1
    return marked.where(held).select(*df.columns), marked.where(~held).select(*df.columns)
