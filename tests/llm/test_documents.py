"""Filters, deduplication and mixing against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from spokewise.llm import exact_dedup, language, mixing, quality, simhash

SCHEMA = "doc_id long, text string, source string, lang string, digest int, fp string, size int, suspect int"


def made(spark, rows):
    """Documents with columns named like those the operators use inside."""
    return spark.createDataFrame([(*row, *["x"] * (4 - len(row)), 1, "fp", 2, 3) for row in rows], SCHEMA)


def words(seed, n, pool=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(pool)}" for _ in range(n)]


ODD = [(1, "same"), (2, "same"), (2, "same"), (3, None), (4, ""), (None, "alone"), (None, "same"), (5, "Same"),
       (6, " "), (7, "x" * 50_000), (8, "x" * 50_000), (9, "one two")]


def test_exact_groups(spark):
    got = exact_dedup.duplicate_groups(made(spark, ODD)).toPandas()
    groups = defaultdict(list)
    for doc_id, text in ODD:
        groups[text or ""].append(-1 if doc_id is None else doc_id)
    want = sorted((-1 if i is None else i, max(groups[t or ""]), len(groups[t or ""]),
                   hashlib.sha256((t or "").encode()).hexdigest()) for i, t in ODD)
    found = got.fillna({"doc_id": -1, "keep_id": -1})
    assert sorted(zip(found.doc_id, found.keep_id, found.group_size, found.text_sha256, strict=True)) == want
    assert (found.kept == (found.doc_id == found.keep_id)).all()


def test_drop_duplicates_keeps_whole_rows(spark):
    docs = made(spark, ODD)
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.text or "", r.doc_id or 0) for r in left.collect()) == sorted(
        [("same", 2), ("", 4), ("alone", 0), ("Same", 5), (" ", 6), ("x" * 50_000, 8), ("one two", 9)])


def test_more_texts_than_a_filter_can_tell_apart(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup.bloom, "MAX_BITS", 1 << 18)
    docs = spark.range(70_000).select(F.col("id").alias("doc_id"), (F.col("id") % 69_000).cast("string").alias("text"), F.lit(1).alias("range"))
    parts = exact_dedup._ranges(docs, F.xxhash64("text"))
    assert len(parts) == 3 and sum(part.count() for part, _ in parts) == 70_000
    # Nearly all texts that occur once pass without a shuffle, and none that repeats does.
    seen = [part.where(may_repeat).select((F.col("doc_id") % 69_000 < 1_000).alias("repeats")) for part, may_repeat in parts]
    assert sum(part.where("repeats").count() for part in seen) == 2_000
    assert sum(part.where("not repeats").count() for part in seen) < 7_000
    got = exact_dedup.duplicate_groups(docs)
    assert got.count() == 70_000 and got.where("kept").count() == 69_000
    assert got.where("keep_id != doc_id + if(doc_id < 1000, 69000, 0) or group_size != if(doc_id % 69000 < 1000, 2, 1)").count() == 0
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns and left.agg(F.count("*"), F.min("doc_id")).first()[:] == (69_000, 1_000)


def plain_fingerprint(text):
    parts = (text or "").lower().split()
    shingles = [" ".join(parts[i:i + 4]) for i in range(max(1, len(parts) - 3))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def near_rows():
    rows = list(ODD)
    for family in range(12):
        base = words(family, 300)
        for copy in range(6):
            changed = list(base)
            for at in random.Random(family * 10 + copy).sample(range(300), copy):
                changed[at] = "changed"
            rows.append((100 + family * 10 + copy, " ".join(changed)))
    return rows


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 3)  # so that groups are cut into tiles
    rows = near_rows()
    fps = [plain_fingerprint(text) for _, text in rows]
    parent = list(range(len(rows)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a, b in combinations(range(len(rows)), 2):
        if (fps[a] ^ fps[b]).bit_count() <= 4:
            parent[root(a)] = root(b)
    smallest = defaultdict(lambda: 10 ** 9)
    for i, (doc_id, _) in enumerate(rows):
        smallest[root(i)] = min(smallest[root(i)], 10 ** 9 if doc_id is None else doc_id)
    want = sorted((doc_id or 0, fps[i], smallest[root(i)] % 10 ** 9) for i, (doc_id, _) in enumerate(rows))
    got = simhash.near_duplicates(made(spark, rows)).fillna({"component_id": 0, "doc_id": 0}).collect()
    assert sorted((r.doc_id, r.fp % 2 ** 64, r.component_id) for r in got) == want
    left = simhash.drop_near_duplicates(made(spark, rows)).collect()
    assert {r.doc_id for r in left if r.doc_id} == {c for _, _, c in want if c}


def test_links_within_finds_every_link():
    rng = np.random.default_rng(5)
    fps = np.unique(np.r_[rng.integers(0, 2 ** 63, 50, np.uint64), np.uint64(7) ^ (np.uint64(1) << np.arange(20, dtype=np.uint64))])
    links = simhash.links_within(fps, 4, simhash.reference_fingerprints())
    linked = {int(x) for link in links for x in link}
    assert linked == {int(a) for a in fps for b in fps if a != b and int(a ^ b).bit_count() <= 4}
    assert len(links) == 19


def plain_targets(sizes):
    """Share by weight; fix sources above three times their size; share again."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weight = {name: i % 3 + 1 for i, name in enumerate(names)}
    full, total = {}, sum(sizes.values())
    while True:
        free = [n for n in names if n not in full]
        unit = (total - sum(full.values())) / max(1, sum(weight[n] for n in free))
        above = [n for n in free if unit * weight[n] > 3 * sizes[n]]
        if not above:
            return full | {n: unit * weight[n] for n in free}
        full |= {n: 3 * sizes[n] for n in above}


def test_mix_fills_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 16)  # several ranges in a source
    rows = [(i, " ".join(words(i, i % 37)), ["a", "b", "c", "c", "c", "c", None, "é"][i % 8]) for i in range(400)]
    rows += [(1000, None, "nothing"), (1001, "tiny text", "tiny"), (1001, "tiny text", "tiny")]
    plan = mixing.mix_plan(made(spark, rows)).toPandas()
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    targets = plain_targets(sizes)
    for source, part in plan.groupby("source", dropna=False):
        source = None if pd.isna(source) else source
        assert (part.source_size == sizes[source]).all()
        assert part.target.iloc[0] == pytest.approx(targets[source])
        assert part.taken.sum() == round(part.target.iloc[0])
    assert (plan.taken <= 3 * plan["size"]).all() and (plan.taken >= 0).all()
    docs = made(spark, rows)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    copies = mixed.groupBy("doc_id").count().toPandas().set_index("doc_id")["count"].to_dict()
    assert copies == {i: n for i, n in plan.groupby("doc_id").copies.sum().items() if n}


def test_mix_uses_column_functions_only(spark):
    plan = mixing.mix(made(spark, [(1, "a b", "s")]))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_quality_on_held_out_text(spark):
    good = [(i, " ".join(words(i, 40 + i % 50)) + ".") for i in range(600)]
    bad = [(1000 + i, " ".join(f"{w}$$$ !!" for w in words(i, 30)).upper()) for i in range(150)]
    docs = made(spark, good + bad + ODD)
    trusted = spark.range(0, 300).withColumnRenamed("id", "doc_id")
    model = quality.learn(docs.where("doc_id % 4 != 2"), trusted.where("doc_id % 4 != 2"))
    assert 0.7 < model.prior < 0.95
    scores = docs.withColumn("score", quality.score(model, docs.text)).toPandas()
    assert scores.score.between(0, 1).all()
    held = scores[(scores.doc_id % 4 == 2) & (scores.doc_id > 20)]
    assert ((held.score >= 0.7) == (held.doc_id < 1000)).mean() > 0.97


def test_language_on_held_out_text(spark):
    letters = {"north": "aeknrst", "south": "aoilmcp", "far": "дежзик"}
    rows = []
    for i in range(240):
        lang = list(letters)[i % 3]
        rng = random.Random(i)
        rows.append((i, " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(30)).title(), "s", lang))
    docs = made(spark, rows + [(900, None, "s", "north"), (901, "12 ½ !", "s", None), (902, "", "s", "x")])
    known = language.learn(docs.where("doc_id % 4 != 2"))
    assert sorted(known) == sorted(letters)
    got = docs.withColumn("answer", language.identify(known, docs.text)).select("doc_id", "lang", "answer.*").toPandas()
    assert (got[got.doc_id < 900].lang == got[got.doc_id < 900].lang_pred).all()
    assert set(got[got.doc_id >= 900].lang_pred) == {"und"} and got.score.between(0, 1).all()


def test_long_text_profile_is_the_sum_of_its_slices():
    text = "abc def " * 60_000
    assert np.argmax(language.profiles([text])) == np.argmax(language.profiles([text[:8_000]]))


def test_empty_tables(spark):
    none = made(spark, ODD).where("false")
    assert exact_dedup.duplicate_groups(none).count() == exact_dedup.drop_duplicates(none).count() == 0
    assert simhash.near_duplicates(none).count() == simhash.drop_near_duplicates(none).count() == 0
    assert mixing.mix_plan(none).count() == mixing.mix(none).count() == 0
    model = quality.learn(none, none)
    some = made(spark, ODD)
    assert {r[0] for r in some.select(quality.score(model, some.text)).collect()} == {0.5}
    assert {r[0].lang_pred for r in some.select(language.identify(language.learn(none), some.text)).collect()} == {"und"}
