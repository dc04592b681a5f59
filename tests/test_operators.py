"""Generic operators on small hand-made tables, odd rows included."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martlet.functions.text import amount_text, currency_text, join_address_lines, member_label
from martlet.operators import (
    add_default_members,
    dedupe_last_wins,
    flag_missing_keys,
    insert_missing_members,
    left_join_skipping_nulls,
    lookup_key_by_name,
    nan_to_null,
    upsert_dimension,
    upsert_fact,
)


def test_upsert_dimension_incoming_null_overwrites(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    incoming = spark.createDataFrame([(2, None), (3, "c")], "id long, v string")
    got = sorted(upsert_dimension(target, incoming, "id").collect())
    assert [tuple(r) for r in got] == [(1, "a"), (2, None), (3, "c")]


def test_upsert_dimension_keeps_unsupplied_columns(spark):
    target = spark.createDataFrame([(1, "a", 10)], "id long, v string, w int")
    incoming = spark.createDataFrame([(1, "z")], "id long, v string")
    assert [tuple(r) for r in upsert_dimension(target, incoming, "id").collect()] == [(1, "z", 10)]


def test_upsert_fact_empty_incoming_and_year_move(spark):
    target = spark.createDataFrame([(1, "2011-01-01"), (2, "2012-01-01")], "id long, d string")
    empty = spark.createDataFrame([], "id long, d string")
    assert sorted(tuple(r) for r in upsert_fact(target, empty, "id").collect()) == \
        [(1, "2011-01-01"), (2, "2012-01-01")]
    moved = spark.createDataFrame([(1, "2013-05-05")], "id long, d string")
    assert sorted(tuple(r) for r in upsert_fact(target, moved, "id").collect()) == \
        [(1, "2013-05-05"), (2, "2012-01-01")]


def test_dedupe_last_wins_with_repeats(spark):
    df = spark.createDataFrame(
        [(1, 1, "x"), (1, 2, "y"), (1, 2, "y"), (2, 5, "z"), (2, 3, "w")],
        "k long, version int, v string")
    got = dedupe_last_wins(df, "k", [F.col("version").desc()]).orderBy("k").collect()
    assert [(r.k, r.v) for r in got] == [(1, "y"), (2, "z")]


def test_insert_missing_members_adds_each_value_once(spark):
    target = spark.createDataFrame([(1, "a")], "id long, name string")
    values = spark.createDataFrame([(1,), (5,), (5,), (None,)], "id long")
    got = sorted(tuple(r) for r in insert_missing_members(target, values, "id").collect())
    assert got == [(1, "a"), (5, None)]


def test_lookup_key_by_name_is_byte_exact(spark):
    df = spark.createDataFrame([(3, "X"), (1, " X "), (2, "X")], "id long, name string")
    got = {r.id: r.resolved_id for r in lookup_key_by_name(df, "name", "id").collect()}
    assert got == {3: 2, 2: 2, 1: 1}


def test_nan_to_null_keeps_text_nan(spark):
    df = spark.createDataFrame([(float("nan"), "NAN")], "x double, code string")
    r = nan_to_null(df).collect()[0]
    assert r.x is None and r.code == "NAN"


def test_add_default_members(spark):
    df = spark.createDataFrame([(5, "a", 7)], "id long, name string, parent long")
    got = sorted(tuple(r) for r in add_default_members(df, {"id": 0, "parent": 0}).collect())
    assert got == [(0, None, 0), (5, "a", 7)]


def test_flag_missing_keys_and_null_safe_join(spark):
    df = spark.createDataFrame([(1, 0), (2, 0), (3, 7), (4, None)], "id long, k long")
    parent = spark.createDataFrame([(0,)], "k long")
    got = {r.id: r.bad for r in flag_missing_keys(df, "k", parent, "bad").collect()}
    assert got == {1: False, 2: False, 3: True, 4: False}
    other = spark.createDataFrame([(0, "zero")], "k long, name string")
    joined = {r.id: r.name for r in left_join_skipping_nulls(df, other, "k").collect()}
    assert joined == {1: "zero", 2: "zero", 3: None, 4: None}


def test_text_functions(spark):
    # Names and addresses here are made up for the test.
    df = spark.createDataFrame(
        [("1 Main St", None, "Ana", "Oakley", 10007, Decimal("4576314.5950")),
         ("2 Side Rd", "Unit 1", None, "X", 2, Decimal("-1234.5000"))],
        "l1 string, l2 string, f string, l string, id long, amt decimal(38,4)")
    rows = df.select(join_address_lines("l1", "l2").alias("a"),
                     member_label("f", "l", "id").alias("n"),
                     amount_text("amt").alias("t")).collect()
    assert rows[0].a == "1 Main St " and rows[1].a == "2 Side Rd Unit 1"
    assert rows[0].n == "Ana Oakley - 10007" and rows[1].n is None
    assert rows[0].t == "4,576,314.60" and rows[1].t == "-1,234.50"


def test_currency_text(spark):
    df = spark.createDataFrame([(Decimal("1234.505"),), (Decimal("-0.004"),), (None,)],
                               "a decimal(38,4)")
    got = [r.t for r in df.select(currency_text("a").alias("t")).collect()]
    assert got == ["$1,234.51", "$0.00", None]


@pytest.mark.parametrize("max_rows", [1, 2, 3])
def test_upsert_fact_with_more_keys_than_are_broadcast(spark, max_rows):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (3, "d")], "id int, v string")
    incoming = spark.createDataFrame([(1, "x"), (2, "y"), (4, "z")], "id int, v string")
    merged = upsert_fact(target, incoming, "id", max_rows=max_rows)
    assert sorted(map(tuple, merged.collect()), key=str) == \
        sorted([(1, "x"), (2, "y"), (4, "z"), (None, "c"), (3, "d")], key=str)
    if max_rows > 1:  # the arriving keys or those that stay are few, so no target row moves
        assert "Exchange hashpartitioning" not in merged._jdf.queryExecution().executedPlan().toString()
