"""The landing CSV dialect: write, strict read, quarantine, preview."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from helpers import rows
from wareflow.model import ORDER_HEADERS
from wareflow.sources import fs, landing
from wareflow.sources.landing import preview, read_landing, read_landing_quarantine, write_landing

SCHEMA = "id bigint, s string, m decimal(10,2), d date, b binary"

TRICKY = [
    (1, 'comma, "quote" and \\backslash', Decimal("0.50"), dt.date(2024, 1, 2), bytes([0, 255, 16])),
    (2, "  padded  ", Decimal("-12.00"), None, None),
    (3, "Ünïcödé ñ", None, dt.date(1999, 12, 31), b""),
    (4, "007", Decimal("99999999.99"), None, None),
    (5, "line\r\nbreak", Decimal("1.00"), None, None),
    (6, None, None, None, None),
    (7, "", None, None, None),
]


def test_round_trip_keeps_text_except_line_breaks_and_empty(spark, scratch):
    df = spark.createDataFrame(TRICKY, SCHEMA)
    landed = write_landing(df, f"{scratch}/t", cursor="d")
    assert landed.rows == 7 and landed.max_cursor == dt.date(2024, 1, 2)
    back = read_landing(spark, f"{scratch}/t", df.schema)
    expected = [(1, 'comma, "quote" and \\backslash', "0.50", dt.date(2024, 1, 2), "00ff10"),
                (2, "  padded  ", "-12.00", None, None),
                (3, "Ünïcödé ñ", None, dt.date(1999, 12, 31), None),
                (4, "007", "99999999.99", None, None),
                (5, "line  break", "1.00", None, None),
                (6, None, None, None, None),
                (7, None, None, None, None)]
    assert rows(back) == rows(expected)


def test_a_compressed_landing_reads_as_a_plain_one(spark, scratch, monkeypatch):
    monkeypatch.setattr(landing, "COMPRESSED_RECORDS", 3)  # such files cannot be split, so none may be large
    df = spark.createDataFrame(TRICKY, SCHEMA).coalesce(1)
    write_landing(df, f"{scratch}/plain")
    assert write_landing(df, f"{scratch}/gz", cursor="d", compressed=True).rows == 7
    assert len([f for f in fs.list_names(spark, f"{scratch}/gz") if f.endswith(".csv.gz")]) == 3
    assert rows(read_landing(spark, f"{scratch}/gz", df.schema)) == rows(read_landing(spark, f"{scratch}/plain", df.schema))
    assert preview(spark, f"{scratch}/gz", 4).collect() == preview(spark, f"{scratch}/plain", 4).collect()


def test_lines_are_fully_quoted_with_header(spark, scratch):
    df = spark.createDataFrame([(1, 'a"b', Decimal("2.50"), dt.date(2024, 5, 6), None)], SCHEMA)
    write_landing(df, f"{scratch}/q")
    lines = [r[0] for r in spark.read.text(f"{scratch}/q").collect()]
    assert '"id","s","m","d","b"' in lines
    assert '"1","a""b","2.50","2024-05-06",""' in lines


def test_empty_batch_still_lands_a_folder(spark, scratch):
    df = spark.createDataFrame([], SCHEMA)
    landed = write_landing(df, f"{scratch}/e", cursor="d")
    assert landed.rows == 0 and landed.max_cursor is None
    assert fs.exists(spark, f"{scratch}/e")
    assert read_landing(spark, f"{scratch}/e", df.schema).count() == 0


def test_zero_byte_file_reads_as_empty_batch(spark, scratch):
    fs.touch(spark, f"{scratch}/z/part-0.csv")
    assert read_landing(spark, f"{scratch}/z", ORDER_HEADERS.schema).count() == 0


def test_text_in_an_integer_column_fails_the_strict_read(spark, scratch):
    fs.touch(spark, f"{scratch}/bad/part-0.csv", '"id","s"\n"12","ok"\n"x1","bad"\n')
    with pytest.raises(Exception):
        read_landing(spark, f"{scratch}/bad", spark.createDataFrame([], "id bigint, s string").schema).collect()


def test_quarantine_sets_malformed_records_aside(spark, scratch):
    # Made-up landing lines, some deliberately malformed for the test.
    text = ('"orderNumber","orderDate","requiredDate","shippedDate","status","comments","customerNumber"\n'
            '"1","2024-01-02","2024-01-09","","Shipped","fine, ok","10"\n'
            '"2","2024-13-02","2024-01-09","","Shipped","","10"\n'
            '"x","2024-01-02","2024-01-09","","Shipped","","10"\n'
            '"4","2024-01-02","2024-01-09","","","","10"\n'
            '"5","2024-01-02"\n')
    fs.touch(spark, f"{scratch}/in/part-0.csv", text)
    accepted, rejected = read_landing_quarantine(
        spark, f"{scratch}/in", ORDER_HEADERS.schema,
        required=("orderNumber", "orderDate", "requiredDate", "status", "customerNumber"),
        quarantine_path=f"{scratch}/quarantine")
    assert rows(accepted) == [(1, dt.date(2024, 1, 2), dt.date(2024, 1, 9), None, "Shipped", "fine, ok", 10)]
    got = {r["line_no"]: r["reason"] for r in rejected.collect()}
    assert set(got) == {3, 4, 5, 6}
    assert "orderDate" in got[3] and "orderNumber" in got[4] and "status" in got[5] and "fields" in got[6]


def test_preview_shows_header_and_four_lines(spark, scratch):
    lines = "\n".join([f'"{i}"' for i in range(1, 10)])
    fs.touch(spark, f"{scratch}/p/part-0.csv", '"n"\n' + lines + "\n")
    got = [(r["line_no"], r["line"]) for r in preview(spark, f"{scratch}/p").collect()]
    assert got == [(1, '"n"'), (2, '"1"'), (3, '"2"'), (4, '"3"'), (5, '"4"')]


def test_preview_of_a_missing_file_gives_no_rows(spark, scratch):
    assert preview(spark, f"{scratch}/missing").count() == 0


def test_empty_text_can_stay_empty(spark, scratch):
    df = spark.createDataFrame([(1, "", None, None, None), (2, None, Decimal("1.00"), dt.date(2024, 1, 1), b"\x01")],
                               SCHEMA)
    write_landing(df, f"{scratch}/keep")
    got = rows(read_landing(spark, f"{scratch}/keep", df.schema, empty_text_as_null=False))
    # Null and empty text land alike, so both come back as empty text.
    assert got == rows([(1, "", None, None, None), (2, "", "1.00", dt.date(2024, 1, 1), "01")])


@pytest.mark.parametrize("day,price", [("2024", "1.20"), ("2024-01-05Tjunk", "1.20"), ("2024-01-05", "1.239"), ("2024-02-30", "1"), ("2024-01-05", "1e2")])
def test_values_that_do_not_fit_are_neither_completed_nor_rounded(spark, scratch, day, price):
    # Made-up records whose date or price is damaged.
    schema = T.StructType([T.StructField("day", T.DateType()), T.StructField("price", T.DecimalType(10, 2))])
    spark.createDataFrame([(day, price)], "day string, price string").write.option("header", True).option("quoteAll", True).csv(scratch)
    with pytest.raises(Exception, match="malformed landing record"):
        read_landing(spark, scratch, schema).collect()
    accepted, rejected = read_landing_quarantine(spark, scratch, schema, (), f"{scratch}-rejected")
    assert accepted.count() == 0 and rejected.count() == 1
