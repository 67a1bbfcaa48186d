"""Corpus operators against brute force, on small made-up texts."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyspark.llm.alignment import banded_distances
from tallyspark.llm.components import connected_components
from tallyspark.llm.decontamination import benchmark_matches
from tallyspark.llm.jaccard import near_copies
from tallyspark.llm.language import fit_languages
from tallyspark.llm.licenses import _BSD_THREE, _BSD_TWO, license_notices
from tallyspark.llm.lines import _bags, _bags_allow, _binary, _commonness, _merged, _near_marks, _neighbours, _packed_marks, _simhash, drop_repeated_lines
from tallyspark.llm.packing import encode, load_encoder, pack_documents
from tallyspark.llm.passages import cut_passages, repeated_passages
from tallyspark.llm.sharding import shard_documents
from tallyspark.llm.toxicity import fit_toxicity
from tallyspark.llm.vectors import top_products

SCHEMA = "doc_id long, text string, source string"


def words(seed: int, n: int) -> list[str]:
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("abcdefghij"), rng.integers(2, 9))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list:
    """Near and exact copies, a shared passage, and null, empty, blank and very long texts."""
    base, shared = words(1, 300), " ".join(words(2, 60))
    edited = [*base]
    edited[40], edited[200] = "changed", "words"
    rows = [" ".join(base), " ".join(edited), " ".join(base).upper(), " ".join(words(3, 80)) + " " + shared,
            shared + "\n" + " ".join(words(4, 90)), None, "", " \n\t ", "one two", "One TWO", "x" * 50_000,
            " ".join(words(5, 20_000)), "é ñ ö    x  y", "ab" * 400]
    return [*enumerate(rows), (3, rows[3])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "made up") for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_copies_follow_the_exact_rule(docs, none, texts):
    def shingles(text):
        own = (text or "").lower().split()
        return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()

    sets = {i: shingles(t if i != 12 else None) for i, t in texts}
    got = {r.doc_id: r for r in near_copies(docs).collect()}
    for i in sets:
        linked = [j for j in sets if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
        if i != 12:
            assert (got[i].n_shingles, got[i].component_id) == (len(sets[i]), min(linked, default=i))
    assert near_copies(none).count() == 0


def test_passages_equal_a_byte_by_byte_search(docs, none, texts):
    raw = [(i, (t or "").encode()) for i, t in texts]
    seen: dict[bytes, int] = {}
    for _, t in raw:
        for p in range(len(t) - 199):
            seen[t[p:p + 200]] = seen.get(t[p:p + 200], 0) + 1
    cut = repeated_passages(docs).select("doc_id", cut_passages(F.col("text"), F.col("passages")).alias("c"))
    got = {r.doc_id: r.c for r in cut.collect()}
    for i, t in raw:
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - 199):
            if seen[t[p:p + 200]] > 1:
                gone[p:p + 200] = True
        assert got[i].n_removed == gone.sum()
        assert bytes(got[i].kept) == bytes(b for b, g in zip(t, gone) if not g)
    assert repeated_passages(none).count() == 0


@pytest.mark.parametrize("range_bytes", [1 << 27, 2000])
def test_shards_are_even_and_slots_gapless(docs, none, range_bytes):
    rows = docs.where("doc_id <> 10 and doc_id <> 11")
    got = shard_documents(rows.unionByName(rows.withColumn("doc_id", F.col("doc_id") + 100)), 3, range_bytes).collect()
    assert len(got) == 2 * rows.count()
    for shard in {r.shard for r in got}:
        own = [r for r in got if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
    sizes = [sum(r.size for r in got if r.shard == s) for s in range(3)]
    assert max(sizes) - min(sizes) <= 2 * max(r.size for r in got)
    assert shard_documents(none, 3).count() == 0


def test_packing_round_trip(docs, none, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = pack_documents(docs.dropDuplicates(["doc_id"]), path, open_windows=2).collect()
    for i, text in dict(texts).items():
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert b"".join(bytes(p.ids) for p in own) == ids
        assert all(zlib.crc32(bytes(p.ids)) == p.ids_crc32 for p in own)
    for sequence in {p.sequence_id for p in pieces}:
        end = 0
        for p in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= 1024
    assert pack_documents(none, path).count() == 0


def test_white_space_is_encoded_as_by_the_tokenizer():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    gaps = [" ", "  ", "\n", "\n\n", "\n\n\n", " \n", "\n ", "\n \n", "\t\n", "\n\t", "\r\n\r\n", "\u00a0\n", "\n\u00a0", "\u3000 ", "\u2003\n\n"]
    texts = [f"{a}{gap}{b}" for gap in gaps for a in ("", "one", "é", ".") for b in ("", "two", "ö", "(", "7")]
    texts += [f"{a}{gap}<|endoftext|>{b}" for gap in ["", *gaps] for a in ("", "one", ".") for b in ("", "two", "\n\nö", " <|endoftext|>")]
    texts += ["<|endof", "text|>", "", "", "\n\n", "<|endoftext|>"]  # a special token never spans two texts
    raw = [text.encode() for text in texts]
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in raw])])
    tokens, bounds = encode(np.frombuffer(b"".join(raw), np.uint8), offsets, load_encoder(path))
    tokenizer = Tokenizer.from_file(path)
    for text, a, b in zip(texts, bounds, bounds[1:]):
        assert tokens[a:b].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_packed_documents_carry_their_ids(spark, docs):
    pieces = corpus_pipeline.pack(spark, docs, "").collect()
    assert pieces and all(len(p.ids) == 4 * p.length and zlib.crc32(bytes(p.ids)) == p.ids_crc32 for p in pieces)


def test_lines_keep_one_occurrence(spark):
    line = " ".join(words(7, 120))
    typo = line.replace(line.split()[8], "typo")
    rows = [(1, f"{line}\nshort", "a"), (2, f"own words of the second text\n{typo}\nshort", "a"), (3, line, "a"), (4, None, "a"), (5, "", "a")]
    got = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: f"{line}\nshort", 2: "own words of the second text", 4: None, 5: ""}
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_own_short_lines_outlive_a_repeated_one(spark):
    line = " ".join(words(7, 20))
    rows = [(1, line, "a"), (2, f"{line}\nroses are red\n\nviolets are blue", "a"), (3, f"{line}\n \n", "a")]
    got = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: line, 2: "roses are red\n\nviolets are blue"}


def test_short_lines_and_scripts_without_spaces_are_compared(spark):
    chinese = "".join(chr(0x4E00 + 37 * i) for i in range(30))
    near = chinese[:9] + "天地" + chinese[11:]
    rows = [(1, f"Read more\n{chinese}\n---\n\nchapter one", "a"), (2, f"READ more!\n\n***\n{chinese}\n---\nchapter two", "a"), (3, f"{near}\nown", "a")]
    got = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: rows[0][1], 2: "\n***\nchapter two", 3: "own"}


def test_lines_with_a_fifth_of_other_words_are_found(spark):
    rng, rows = np.random.default_rng(4), []
    for i in range(120):
        line = words(1000 + i, (5, 10, 20, 60)[i % 4])
        edited = [*line]
        for at in rng.choice(len(line), len(line) // 5, replace=False):
            edited[at] = f"other{i}x{at}"
        rows += [(i, " ".join(line), "a"), (1000 + i, " ".join(edited), "a")]
    kept = {r.doc_id for r in drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).select("doc_id").collect()}
    assert kept >= set(range(120))
    left = kept - set(range(120))
    assert len(left) <= 3 and all(i % 4 == 3 for i in left)  # only the longest lines may be missed


def test_crowded_near_lines_form_one_group(spark):
    base = words(11, 200)
    rows = [(i, " ".join(base[:i] + [f"word{i}"] + base[i + 1:]), "a") for i in range(40)]
    rows += [(100 + i, " ".join(words(20 + i, 30)), "a") for i in range(10)]
    kept = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).select("doc_id").collect()
    assert sorted(r.doc_id for r in kept) == [0, *range(100, 110)]


def test_word_counts_rule_out_unlike_lines_only(spark):
    rng = np.random.default_rng(8)
    line = rng.choice(40, 300, p=np.arange(1, 41) / 820).astype(np.uint64)  # the same words in other amounts are another line
    near = np.concatenate([line[30:], rng.choice(40, 30).astype(np.uint64)])
    bags = _bags(np.concatenate([line, near, 39 - line]), np.array([300, 300, 300])).reshape(3, -1).tolist()
    rows = spark.createDataFrame([(i, 300, bags[0], bags[i]) for i in (1, 2)], "i int, words int, a array<int>, b array<int>")
    a, b = ({"words": F.col("words"), "bag": F.col(side)} for side in "ab")
    assert [r.i for r in rows.where(_bags_allow(a, b, 0.8)).collect()] == [1]


def test_neighbours_do_not_depend_on_batches():
    rng = np.random.default_rng(9)
    mark = np.repeat(np.arange(200), rng.choice([1, 2, 4, 5, 30], 200))
    rows = pa.RecordBatch.from_pydict({
        "mark": mark, "key": np.arange(mark.size), "parity": np.zeros(mark.size, np.int64), "words": np.full(mark.size, 9, np.int32)})
    size = np.bincount(mark)[mark]
    place = np.arange(mark.size) - np.searchsorted(mark, mark)
    expected = [(i, size[i] > 4, [i - k for k in range(1, 1 + min(3, place[i]))]) for i in range(mark.size) if size[i] > 4 or place[i]]
    for step in (1, 3, 7, 1000, mark.size):
        found = [r for batch in _neighbours(0.8)(rows.slice(i, step) for i in range(0, mark.size, step)) for r in batch.to_pylist()]
        assert [(r["key"], r["crowded"], r["before"]) for r in found] == expected


def test_marks_travel_in_blocks_and_find_the_same_lines():
    rng = np.random.default_rng(12)
    size = rng.integers(0, 9, 3000)
    marks = rng.integers(0, 1500, size.sum()) * 4096 + rng.integers(0, 4, size.sum())  # four buckets
    lines = pa.RecordBatch.from_pydict({
        "key": np.arange(3000), "sim": np.zeros(3000, np.int32), "parity": np.zeros(3000, np.int64), "words": np.full(3000, 9, np.int32),
        "marks": _binary(marks, size)})
    owners = {}
    for mark, key in zip(marks.tolist(), np.repeat(np.arange(3000), size).tolist()):
        owners.setdefault(mark, set()).add(key)
    blocks = pa.Table.from_batches(_packed_marks([lines.slice(0, 1000), lines.slice(1000)])).sort_by("bucket")
    assert blocks.num_rows == 4
    found = [r for batch in _near_marks(0.8, few=1)(blocks.to_batches()) for r in batch.to_pylist()]
    expected = {(mark, key): (len(own) > 4, sorted(own)) for mark, own in owners.items() if len(own) > 1 for key in own}
    assert {(r["mark"], r["key"]) for r in found} == {at for at, (crowded, own) in expected.items() if crowded or at[1] != own[0]}
    for r in found:
        crowded, own = expected[r["mark"], r["key"]]
        assert r["crowded"] == crowded and sorted(r["before"]) == own[max(0, own.index(r["key"]) - 3):own.index(r["key"])]
    # A bucket too large to be held at once loses no line: all of its marks count as crowded.
    halves = [pa.Table.from_batches(_packed_marks([part])) for part in (lines.slice(0, 1500), lines.slice(1500))]
    found = [r for batch in _near_marks(0.8, most=100)(pa.concat_tables(halves).sort_by("bucket").to_batches()) for r in batch.to_pylist()]
    assert all(r["crowded"] for r in found) and {(r["mark"], r["key"]) for r in found} == {(mark, key) for mark, own in owners.items() for key in own}


def test_groups_merge_along_later_links(spark):
    groups = spark.createDataFrame([(2, 1), (1, 1), (4, 3), (3, 3), (6, 5), (5, 5)], "node long, component long")
    links = spark.createDataFrame([(2, 4), (8, 9), (4, 7)], "a long, b long")
    assert sorted(map(tuple, _merged(groups, links).collect())) == [(1, 1), (2, 1), (3, 1), (4, 1), (5, 5), (6, 5), (7, 1), (8, 8), (9, 8)]


def test_words_of_every_document_are_counted(spark):
    rows = [(i, f"shared{i % 40} own{i}", "a") for i in range(80)]
    assert np.count_nonzero(_commonness(spark.createDataFrame(rows, SCHEMA))) == 40


@pytest.mark.parametrize("longest", [9, 70_000])
def test_simhash_is_the_majority_of_each_bit(longest):
    rng = np.random.default_rng(6)
    size = np.array([5, longest, 1, 6])
    hashes, starts = rng.integers(0, 1 << 64, size.sum(), np.uint64), np.cumsum(size) - size
    is_long = rng.random(hashes.size) < 0.9
    is_long[starts[2]] = False  # a line of short words only counts them all
    for got, at, n in zip(_simhash(hashes, is_long, starts, size).view(np.uint64), starts, size):
        own = hashes[at:at + n][is_long[at:at + n]] if is_long[at:at + n].any() else hashes[at:at + n]
        ones = [int((own >> np.uint64(bit) & np.uint64(1)).sum()) for bit in range(64)]
        assert int(got) == sum(1 << bit for bit, count in enumerate(ones) if 2 * count > own.size)


def test_benchmark_passages_are_found_with_edits(spark, none):
    passage = " ".join(words(8, 40))
    edited = passage.replace(" ", ", ", 5).upper().replace("A", "Z", 2)
    rows = [(1, f"before {passage} after", "a"), (2, f"{' '.join(words(9, 3000))} {edited}", "a"), (3, " ".join(words(10, 500)), "a"), (4, None, "a")]
    items = spark.createDataFrame([(7, passage), (8, None), (9, "tiny")], "item_id long, text string")
    got = {r.doc_id: [(m.item_id, m.edits) for m in r.matches] for r in benchmark_matches(spark.createDataFrame(rows, SCHEMA), items).collect()}
    assert got == {1: [(7, 0)], 2: [(7, 2)], 3: [], 4: []}
    assert benchmark_matches(none, items).count() == 0


def test_license_notices(spark):
    rows = [(1, "code\nReleased under the  MIT license.\nmore", ""), (2, "the licence of the work is under review", ""), (3, None, "")]
    got = spark.createDataFrame(rows, SCHEMA).select("doc_id", F.inline(license_notices(F.col("text")))).collect()
    assert [(r.doc_id, r.license, r.dice) for r in got] == [(1, "MIT", 1.0)]


@pytest.mark.parametrize("name, notice", [
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
     "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1-or-later", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
     "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("AGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
     "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("BSD-2-Clause", _BSD_TWO), ("BSD-3-Clause", _BSD_THREE.replace("the copyright holder", "Example Company Limited")),
])
def test_similar_licenses_are_told_apart(spark, name, notice):
    rows = [(1, f"some words before\n{notice}\nand more after", "")]
    got = spark.createDataFrame(rows, SCHEMA).select(F.inline(license_notices(F.col("text")))).collect()
    assert [r.license for r in got] == [name]


def test_repeated_query_vectors_keep_their_lower_ranks(spark):
    vectors = spark.createDataFrame([(i, [i, 1]) for i in (0, 0, 1, 2, 3, 4)], "vec_id long, vector array<long>")
    got = top_products(vectors, vectors.where("vec_id = 0"), 3).orderBy("rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in got] == [(0, 1, 1), (0, 2, 2), (0, 3, 3)]


def test_top_products_equal_a_full_sort(spark):
    rng = np.random.default_rng(3)
    table = rng.integers(-3, 4, (300, 12)) * (rng.random((300, 12)) < 0.3)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, vector array<long>").repartition(4)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_products(vectors, vectors.where("vec_id % 20 = 0"), 7, 3).collect()}
    for q in range(0, 300, 20):
        best = sorted((-int(table[q] @ table[i]), i) for i in range(300) if i != q)[:7]
        assert [got[q, r + 1] for r in range(7)] == [(i, -s) for s, i in best]


def test_languages_and_undetermined_texts(spark):
    rows = [(i, " ".join(words(i, 40)) if i % 2 else " ".join(w.translate(str.maketrans("abcdefghij", "klmnopqrst")) for w in words(i, 40)), str(i % 2)) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = fit_languages(docs)
    asked = spark.createDataFrame([("abc def gha bcd",), ("klm nop qrs tkl",), ("12 34!",), (None,)], "text string")
    assert [r.l.lang_pred for r in asked.select(profiles.identify(F.col("text")).alias("l")).collect()] == ["1", "0", "und", "und"]
    assert fit_languages(docs.limit(0)).languages == []
    odd = spark.createDataFrame([("\u2764\ufe0f",), ("abc \u2764\ufe0f",), ("\ufe0f",), (rows[0][1].split()[0],), (rows[1][1].split()[0],)], "text string")
    found = [r.l for r in odd.select(profiles.identify(F.col("text")).alias("l")).collect()]
    assert [f.lang_pred for f in found] == ["und", "1", "und", "0", "1"]


def test_columns_of_any_name_and_rows_delivered_twice_are_handled(spark, tmp_path):
    text = " ".join(words(21, 60))
    docs = spark.createDataFrame([(1, text, 5, "x"), (1, text, 5, "x"), (2, " ".join(words(22, 60)), 6, "y")], "doc_id long, text string, text_key int, matches string")
    assert repeated_passages(docs).columns == [*docs.columns, "passages"]
    kept = corpus_pipeline.keep_distinct(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2] and kept.columns == docs.columns
    spark.createDataFrame([(7, " ".join(words(23, 40)))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert sorted(corpus_pipeline.keep_unleaked(spark, kept, str(tmp_path)).collect()) == sorted(kept.collect())


def test_swapping_groups_keeps_their_mention_neutral(spark):
    """Made-up labels in which one group is mentioned mostly in toxic texts."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(600):
        toxic = int(i % 3 == 0)
        group = "muslims" if rng.random() < (0.8 if toxic else 0.1) else "christians"
        rows.append((" ".join([*words(i, 10), group, "horrid" if toxic and rng.random() < 0.7 else "table"]), toxic))
    sample = spark.createDataFrame(rows, "text string, label int")
    asked = spark.createDataFrame([("the muslims came",), ("the christians came",), ("horrid",), (None,)], "text string")

    def scores(penalty):
        return [r[0] for r in asked.select(fit_toxicity(sample, swap_penalty=penalty).score(F.col("text"))).collect()]

    free, held = scores(0.0), scores(10.0)
    assert abs(held[0] - held[1]) < 0.2 * abs(free[0] - free[1])
    assert held[2] > 0.5 and 0 <= held[3] <= 1


def test_components_and_distances(spark):
    edges = spark.createDataFrame([(9, 8), (8, 7), (7, 6), (6, 1), (20, 30), (5, 5)], "a long, b long")
    assert {r.node: r.component for r in connected_components(edges).collect()} == {9: 1, 8: 1, 7: 1, 6: 1, 1: 1, 20: 20, 30: 20}
    a, b = (np.frombuffer(x, np.uint8) for x in (b"kitten", b"sitting"))
    assert banded_distances([a, a, a], [b, b, a], np.array([3, 1, 0])).tolist() == [3, 2, 0]


@pytest.mark.parametrize("free_ends", [False, True])
def test_distances_equal_the_full_table(free_ends):
    rng = np.random.default_rng(9)
    pairs, band = [], rng.integers(0, 12, 300)
    for _ in band:
        a = rng.integers(0, 4, rng.integers(0, 60))
        b = np.delete(a, rng.integers(0, a.size, 3)) if a.size and rng.random() < 0.6 else rng.integers(0, 4, rng.integers(0, 60))
        pairs.append((a, b))
    for (a, b), k, got in zip(pairs, band, banded_distances([a for a, _ in pairs], [b for _, b in pairs], band, free_ends)):
        row = [0] * (b.size + 1) if free_ends else list(range(b.size + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        full = min(row) if free_ends else row[-1]
        if free_ends and got != min(full, k + 1):  # a match that begins later than the band allows is not looked for
            assert got > full
        else:
            assert got == min(full, k + 1)
