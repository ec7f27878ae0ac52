"""Dense ids, the one-pass sparse filter and salted top-n, against brute force."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from reviewrec.operators.index import dense_index, filter_sparse
from reviewrec.operators.ranking import top_n_per_group


def test_dense_index_is_binary_ordered_and_contiguous(spark):
    keys = ["b", "a", "B", "a ", "A", "\u00e9", "a", "Z", "b"] * 3
    df = spark.createDataFrame([(k,) for k in keys] + [(None,)], "k string")
    got = sorted((r.idx, r.k) for r in dense_index(df, "k").collect())
    want = sorted(set(keys), key=lambda s: s.encode("utf-8"))
    assert [k for _, k in got] == want
    assert [i for i, _ in got] == list(range(len(want)))


def test_dense_index_ignores_partitioning(spark):
    df = spark.createDataFrame([(f"U{random.Random(i).randint(0, 500):04d}",) for i in range(2000)], "k string")
    a = {r.k: r.idx for r in dense_index(df, "k", partitions=3).collect()}
    b = {r.k: r.idx for r in dense_index(df.repartition(11), "k", partitions=7).collect()}
    assert a == b


def test_filter_sparse_is_one_pass(spark):
    rows = [(1, "u1", "p1"), (2, "u1", "p1"), (3, "u1", "p2"), (4, "u2", "p1"), (5, "u2", "p3"), (6, "u2", "p3"),
            (7, "u3", "p1")]
    df = spark.createDataFrame(rows, "review_id long, user_id string, parent_asin string")
    got = sorted(r.review_id for r in filter_sparse(df, 3, 3).collect())
    # u3 has one row and goes; p1 keeps 3 of the remaining rows, p2 and p3 fewer.
    assert got == [1, 2, 4]


def test_top_n_per_group_matches_window_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = [("hot" if i % 3 else f"g{i % 17}", rng.randint(0, 50), f"k{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, k string")
    order = [F.col("v").desc(), F.col("k").asc()]
    got = top_n_per_group(df, ["g"], order, 4)
    brute = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).where("rank <= 4")
    assert sorted(got.collect()) == sorted(brute.collect())


def test_top_n_per_group_with_per_row_limit(spark):
    rows = [("a", i, 2) for i in range(10)] + [("b", i, 0) for i in range(3)] + [("c", i, 5) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, v int, n int")
    got = top_n_per_group(df, ["g"], [F.col("v").desc()], "n")
    assert sorted((r.g, r.v, r.rank) for r in got.collect()) == sorted([
        ("a", 9, 1), ("a", 8, 2), ("c", 2, 1), ("c", 1, 2), ("c", 0, 3)
    ])
