"""Property tests: random rows through the landing round trip, deduplication and upserts."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import rows
from wareflow.operators.clean import dedup
from wareflow.operators.merge import upsert
from wareflow.session import work_dir
from wareflow.sources.landing import read_landing, write_landing

TEXT = st.text(alphabet=st.sampled_from(list('ab ,"\\\'\r\nÅé漢0')), max_size=12)
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(st.tuples(TEXT, st.one_of(st.none(), st.integers(-10**6, 10**6)),
                          st.one_of(st.none(), st.dates(dt.date(1900, 1, 1), dt.date(2200, 1, 1)))),
                min_size=1, max_size=30))
def test_landing_round_trip(spark, data):
    schema = "id int, s string, m decimal(10,2), d date"
    source = [(i, s, None if c is None else (Decimal(c) / 100).quantize(Decimal("0.01")), d)
              for i, (s, c, d) in enumerate(data)]
    df = spark.createDataFrame(source, schema)
    path = work_dir(spark, "prop-landing")
    write_landing(df, path)
    expected = [(i, (s.replace("\r", " ").replace("\n", " ") or None) if s is not None else None, m, d)
                for i, s, m, d in source]
    assert rows(read_landing(spark, path, df.schema)) == rows(expected)


@SLOW
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.one_of(st.none(), TEXT),
                          st.integers(0, 3)), min_size=1, max_size=40),
       st.integers(1, 5))
def test_dedup_ignores_order_and_partitioning_and_is_idempotent(spark, data, parts):
    schema = "k int, s string, n int"
    one = dedup(spark.createDataFrame(data, schema), ["k"], ["s"])
    other = dedup(spark.createDataFrame(list(reversed(data)), schema).repartition(parts), ["k"], ["s"])
    assert rows(one) == rows(other)
    assert rows(dedup(one, ["k"], ["s"])) == rows(one)
    assert len(rows(one)) == len({r[0] for r in data})


@SLOW
@given(st.lists(st.tuples(st.integers(0, 6), st.one_of(st.none(), TEXT)), max_size=15),
       st.dictionaries(st.integers(0, 9), st.one_of(st.none(), TEXT), max_size=8))
def test_merging_a_unique_batch_twice_equals_once(spark, target, batch):
    schema = "k int, v string"
    t = spark.createDataFrame(target, schema)
    s = spark.createDataFrame(list(batch.items()), schema)
    once = upsert(t, s, ["k"])
    assert rows(upsert(once, s, ["k"])) == rows(once)
    expected = [(k, batch[k]) if k in batch else (k, v) for k, v in target]
    expected += [(k, v) for k, v in batch.items() if k not in {k for k, _ in target}]
    assert rows(once) == rows(expected)
