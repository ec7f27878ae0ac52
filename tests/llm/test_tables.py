"""Mixing, vector, chat and training-order operators against brute force."""

import numpy as np
import pytest

from reviewrec.llm import chat, embedding_dedup, mixing, topk, training_order
from reviewrec.llm.common import shared_folder


@pytest.mark.parametrize("group_rows", [4_000, 40])
def test_mix_meets_targets_and_repeats(spark, monkeypatch, group_rows):
    monkeypatch.setattr(mixing, "GROUP_ROWS", group_rows)
    rows = [(i, f"s{i % 4}" if i % 9 else None, "w " * (i % 50)) for i in range(2_000)] + [(5_000, "empty", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mixing.mix(docs, [5, 2, 1], 1.5).toPandas()
    assert sorted(mixed["doc_id"]) == sorted(r[0] for r in rows) and mixed["copies"].between(0, 2).all()
    by = mixed.assign(taken=mixed["size"] * mixed["copies"]).groupby("source", dropna=False)
    assert (abs(by["taken"].sum() - by["target"].first()) <= 100).all()
    assert by["target"].first().sum() == pytest.approx(1.5 * mixed["size"].sum())
    again = mixing.mix(docs.repartition(7), [5, 2, 1], 1.5).toPandas()
    assert mixed.sort_values("doc_id")["copies"].tolist() == again.sort_values("doc_id")["copies"].tolist()


def test_mix_of_no_documents(spark):
    assert mixing.mix(spark.createDataFrame([], "doc_id long, source string, text string"), [1], 1.5).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(150, 16))
    near = base[:30].repeat(4, axis=0) + rng.normal(scale=0.05, size=(120, 16))
    rows = [(i, [float(x) for x in np.float32(v)], i % 2) for i, v in enumerate([*base, *near, *base[:20], *base[:20]])]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 0), (903, [None] * 16, 0), (904, rows[0][1], None)]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int"), rows


def test_close_vectors_match_all_pairs(vectors):
    table, rows = vectors
    got = embedding_dedup.near_duplicate_vectors(table).toPandas().set_index("vec_id")
    x = np.array([v for _, v, _ in rows], dtype=float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([n for *_, n in rows])
    close = (x @ x.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(close, False)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.minimum(group, np.where(close, group, len(rows)).min(axis=1))
    found = got.loc[range(len(rows))]
    assert close.sum() > 100 and (found["n_links"] <= close.sum(axis=1)).all()
    assert found["n_links"].sum() >= 0.98 * close.sum() and (found["component_id"] == group).mean() > 0.98
    odd = got[got.index >= 900]
    assert len(odd) == 5 and (odd["n_links"] == 0).all() and odd["kept"].all()


def test_top_k_matches_all_scores(vectors):
    table, rows = vectors
    whole = topk.integer_vectors(table, "vec_id", "embedding")
    got = topk.exact_top_k(whole.where("id % 10 = 0"), whole, k=5).toPandas()
    ids = np.array([*range(len(rows)), 901, 904])
    x = np.floor(256 * np.array([*[v for _, v, _ in rows], [0.0] * 16, rows[0][1]], dtype=float))
    for query in ids[ids % 10 == 0]:
        score = x @ x[np.flatnonzero(ids == query)[0]]
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != query][:5]
        mine = got[got["query_id"] == query].sort_values("rank")
        assert mine["id"].tolist() == ids[order].tolist()
        assert mine["score"].tolist() == score[order].tolist()


def plain_cost(roles, repaired):
    last, cost = chat.START, 0.0
    for role, new in zip(roles, repaired):
        cost += chat.STEPS.get(role, chat.STEPS[None])[last, new]
        last = new
    return cost


def test_chat_repair_is_cheapest_and_legal(spark):
    from itertools import product

    # Invented conversations with missing, unknown and repeated roles.
    roles = [["user", "user", "assistant"], ["assistant", "user"], ["user", "system", "assistant"], [None, "bot", "user", "user"],
             ["system", "assistant", "assistant", "user"]]
    rows = [(c, t, r, f"text {c} {t}") for c, turns in enumerate(roles) for t, r in enumerate(turns)]
    rows += rows[:2] + [(9, t, ["user", "assistant", "assistant"][t % 3], None if t == 4 else "long") for t in range(600)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = chat.format_conversations(table).toPandas().sort_values(["conv_id", "turn"])
    assert len(got) == len(set(rows))
    for conv, turns in enumerate(roles):
        mine = [chat.ROLES.index(r) for r in got[got["conv_id"] == conv]["new_role"]]
        assert plain_cost(turns, mine) == min(plain_cost(turns, p) for p in product(range(3), repeat=len(turns)))
    long = got[got["conv_id"] == 9]
    assert [chat.ROLES.index(r) for r in long["new_role"]] == chat.cheapest_roles(long["role"].tolist())
    for _, turns in got.groupby("conv_id"):
        text = "".join(turns["rendered"])
        opened = [part.split("\n")[0] for part in text.split("<|im_start|>")[1:]]
        assert text.count("<|im_end|>") == len(opened) and opened[0] in ("system", "user")
        talk = opened[opened[0] == "system":]
        assert talk == [("user", "assistant")[i % 2] for i in range(len(talk))]


@pytest.mark.parametrize("size", [1, 2, 3, 100, 1_000])
def test_slot_order_is_a_permutation(size):
    order = training_order.SlotOrder(size, key=9)
    slots = order.slot(np.arange(size))
    assert sorted(slots) == list(range(size)) and (order.sequence(slots) == np.arange(size)).all()


def test_shards_hold_every_byte_once(spark):
    docs = [(i, ("%d " % i).encode() * (i % 40)) for i in range(300)] + [(300, None)]
    table = spark.createDataFrame(docs, "doc_id long, ids binary").repartition(3).cache()
    rows = training_order.write_in_training_order(table, shared_folder(spark), 1, b"\xff", sequence_bytes=64, shard_sequences=50)
    listed = rows.orderBy("slot").collect()
    assert [r["slot"] for r in listed] == list(range(len(listed)))
    folder = listed[0]["folder"]
    whole = list(training_order.read_sequences(folder, 0, len(listed), 64, 50))
    assert len(whole) == len(listed) and all(len(s) == 64 for s in whole)
    assert list(training_order.read_sequences(folder, 45, 10, 64, 50)) == whole[45:55]
    back = training_order.SlotOrder(len(whole), 1).sequence(np.arange(len(whole)))
    stream = b"".join(whole[i] for i in np.argsort(back))
    assert sorted(p for p in stream.split(b"\xff") if p) == sorted(ids for _, ids in docs if ids)


def test_every_slot_is_filled_once_when_files_are_split_otherwise(spark):
    # Reads of the staged sequences are split differently than the documents were.
    table = spark.range(400).selectExpr("id as doc_id", "cast(repeat('ab', 200) as binary) as ids").repartition(5)
    odd = table.unionByName(spark.createDataFrame([(None, None), (1, None), (1, None)], "doc_id long, ids binary"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        listed = training_order.write_in_training_order(odd, shared_folder(spark), 3, b"\xff", sequence_bytes=64, shard_sequences=100)
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        rows = listed.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(r["slot"] for r in rows) == list(range(len(rows))) and len(rows) >= 400 * 401 // 64
    written = b"".join(training_order.read_sequences(rows[0]["folder"], 0, len(rows), 64, 100))
    assert len(written) == 64 * len(rows) and written.count(b"a") == written.count(b"b") == 80_000


def test_top_k_counts_repeated_rows_once(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(-3, 4, size=(400, 6))
    x[100:300] = x[100]
    rows = [(i, [float(v) for v in x[i]]) for i in [*range(400), *[7] * 50, *range(0, 400, 20)]]
    table = spark.createDataFrame(rows, "id long, vector array<double>").repartition(4)
    got = topk.exact_top_k(table.where("id % 20 = 0"), table, k=5).collect()
    scores = x @ x.T
    want = {(q, n, i, -s) for q in range(0, 400, 20) for n, (s, i) in enumerate(sorted((-int(scores[q, i]), i) for i in range(400) if i != q)[:5], 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_targets_of_sources_match_a_direct_computation(spark):
    # The source without a name and both small ones stop at twice their words; the excess is shared again.
    sizes = {"a": 100, "b": 4_000, "c": 50, None: 3_000}
    docs = spark.createDataFrame([(n, s, "w " * (size // 50)) for s, size in sizes.items() for n in range(50)], "doc_id long, source string, text string")
    found = {r["source"]: r["target"] for r in mixing.mix(docs, [5, 2, 1], 1.5).select("source", "target").distinct().collect()}
    rest = 1.5 * 7_150 - 200 - 100 - 6_000
    assert found == pytest.approx({"a": 200, "c": 100, "b": rest, None: 6_000})
