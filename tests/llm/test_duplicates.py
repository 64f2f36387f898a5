"""Exact and near duplicates, repeated passages and benchmark items against plain Python."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa

from branchwise.llm.components import connected_components
from branchwise.llm.decontamination import Items, contaminated
from branchwise.llm.exact_duplicates import exact_duplicates, halves
from branchwise.llm.near_duplicates import bits_apart, counter_of, full_outline, near_duplicates, plausible, shingle_counts, shingle_set
from branchwise.llm.passages import TIED, dealt_seeds, packed, repeated_passages, tied, unpacked
from branchwise.llm.selection import kept_once
from tests.llm.helpers import documents, prose


def test_exact_duplicates_keep_the_newest_of_each_text(spark):
    texts = ["Same Text", "other", None, "same text", "", "ÄÖ", "äö", "same text", "same text"]
    rows = [*enumerate(texts), (3, "same text")]
    found = exact_duplicates(*halves(documents(spark, rows))).collect()
    assert len(found) == len(rows)
    groups: dict[bytes, list[int]] = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").translate({c: c + 32 for c in range(65, 91)}).encode(), []).append(doc_id)
    by_digest = {hashlib.sha256(text).hexdigest(): ids for text, ids in groups.items()}
    for row in found:
        ids = by_digest[row.text_sha256]
        assert row.doc_id in ids
        assert (row.keep_id, row.group_size, row.kept) == (max(ids), len(ids), row.doc_id == max(ids))


def test_exact_duplicates_of_an_empty_table(spark):
    empty = documents(spark, [])
    assert exact_duplicates(*halves(empty)).count() == 0
    assert exact_duplicates(empty, documents(spark, [(None, "a"), (None, "a")])).where("kept").count() == 2


def test_lopsided_ids_are_spread_over_shards(spark, monkeypatch):
    monkeypatch.setattr("branchwise.llm.exact_duplicates.SHARD_DIGESTS", 10)
    rows = [(1, "first"), *((10**18 + i, f"text {i % 50}") for i in range(100))]
    found = exact_duplicates(*halves(documents(spark, rows))).collect()
    assert {row.doc_id for row in found if row.kept} == {1, *(10**18 + i for i in range(50, 100))}


def test_near_duplicates_match_brute_force(spark):
    rows = [(0, None), (1, " \n"), (2, "two words"), (3, "Two\tWORDS")]
    for group in range(6):
        words = prose(group, 120).split()
        for copy in range(6):
            changed = words.copy()
            changed[10 * copy : 10 * copy + copy // 2] = ["changed"] * (copy // 2)
            rows.append((10 * group + copy + 10, " ".join(changed)))
    rows.append(rows[-1])
    sets = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        size = min(5, len(words))
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()
    reached = {doc_id: doc_id for doc_id in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    reached[a] = reached[b] = min(reached[a], reached[b])
    found = near_duplicates(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == {i: (len(s), reached[i]) for i, s in sets.items()}
    assert near_duplicates(documents(spark, [])).count() == 0


def test_near_duplicates_are_found_among_many_texts_of_one_template(spark):
    template = prose(20, 93)
    rows = [(i, f"{template} {prose(1000 + i, 11)}") for i in range(3000)]
    copies = {3000 + i: i for i in range(0, 3000, 50)}
    rows += [(copy, " ".join([*rows[i][1].split()[:-7], *prose(9000 + i, 7).split()])) for copy, i in copies.items()]
    found = {row.doc_id: row.component_id for row in near_duplicates(documents(spark, rows)).collect()}
    assert found == {i: copies.get(i, i) for i, _ in rows}


def test_outlines_tell_large_sets_apart_and_never_overstate(spark):
    rng = np.random.default_rng(3)
    for size, other_size, shared in ((5000, 5000, 1000), (5000, 5000, 4900), (9000, 700, 600), (40, 30, 30), (1, 1, 0)):
        values = np.unique(rng.integers(0, 1 << 63, size + other_size, dtype=np.uint64))
        one, other = values[:size], values[size - shared : size - shared + other_size]
        assert bits_apart(full_outline(one), full_outline(other)) <= len(np.setxor1d(one, other))
    sets = [values := rng.integers(0, 1 << 63, 9000, dtype=np.uint64), np.append(values[:8900], values[:100] + np.uint64(1)), values[::-1] // np.uint64(3)]
    table = spark.createDataFrame([(i, 9000, full_outline(s)) for i, s in enumerate(sets)], "doc_id long, n_shingles long, outline binary")
    pairs = spark.createDataFrame([(0, 1), (0, 2), (1, 2)], "a long, b long")
    assert plausible(pairs, table, 85).collect() == [(0, 1)]


def test_shingles_of_all_documents_are_counted(spark):
    texts = [None, *(f"{prose(i % 7, 6)} {prose(i, 2)}" for i in range(6000))]
    counts = shingle_counts(documents(spark, [*enumerate(texts)]))
    sets = [shingle_set((text or "").encode()) for text in texts]
    assert (counts == np.bincount(counter_of(np.concatenate(sets)), minlength=len(counts))).all()


def test_copies_are_linked_through_one_that_is_close_to_all(spark):
    rows = []
    for family in range(60):
        for copy in range(16):
            words = prose(family + 300, 200).split()
            for place in (2 * copy, 2 * copy + 1)[: 1 if copy == 15 else 2]:
                words[6 + 6 * place] = f"changed{place}"
            rows.append((100 * family + copy, " ".join(words)))
    found = {row.doc_id: row.component_id for row in near_duplicates(documents(spark, rows)).collect()}
    assert found == {i: i // 100 * 100 for i, _ in rows}


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 60)] + [(3, 3), (None, 4)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 100 for i in range(100, 161)} | {7: 7} | {i: 7 for i in range(20, 60)}


def test_repeated_passages_are_found_and_clean_texts_are_not(spark):
    shared = prose(1, 80)
    fuzzy = shared.split()
    fuzzy[20:21] = ["another", "word"]
    del fuzzy[60]
    rows = [
        (1, f"{prose(2, 40)} {shared} {prose(3, 30)}"),
        (2, f"{prose(4, 90)} {' '.join(fuzzy).upper()}"),
        (3, prose(5, 300)),
        (4, None),
        (5, " ".join(shared.split()[:30])),
        (6, "again " * 200),
        (6, "again " * 200),
    ]
    found = {(row.doc_id, row.source_id): row for row in repeated_passages(documents(spark, rows)).collect()}
    assert set(found) == {(2, 1)}
    passage = found[2, 1]
    assert (passage.start, passage.end, passage.source_start, passage.source_end) == (90, 170, 40, 120)


def test_packed_values_are_restored_in_few_bytes():
    values = np.array([5, -(1 << 62), 1 << 62, 7, 7, 300])
    for column, width in ((values, 8), (values % 1000, 2), (values * 0 + 1, 1)):
        present, (rows,) = packed(np.array([2, 0, 2, 0, 2, 9]), [column])
        assert present.tolist() == [0, 2, 9]
        assert unpacked(pa.chunked_array([rows])).tolist() == column[[1, 3, 0, 2, 4, 5]].tolist()
        assert sum(map(len, rows)) == 6 * width + 9 * 3


def test_places_that_continue_each_other_are_held_as_one_tie(spark):
    shared = prose(40, 2000)
    rows = [(1, f"{prose(41, 30)} {shared}"), (2, f"{shared} {prose(42, 30)}"), (3, prose(43, 500))]
    ties = tied(dealt_seeds(documents(spark, rows), 3), 1, sources=True).toArrow()
    assert sorted(zip(*(unpacked(ties[name]).tolist() for name in TIED), strict=True)) == [(1, 30, 1, 30, 2000), (2, 0, 1, 30, 2000)]


def test_a_passage_is_found_when_its_parts_occurred_before(spark):
    shared = prose(30, 60).split()
    rows = [(1, shared[:30]), (2, shared[30:]), (3, shared[15:45]), (10, shared), (20, shared)]
    table = documents(spark, [(i, f"{prose(100 + i, 40)} {' '.join(words)} {prose(200 + i, 40)}") for i, words in rows])
    found = [(row.doc_id, row.source_id, row.start <= 40, row.end >= 100) for row in repeated_passages(table).collect()]
    assert found == [(20, 10, True, True)]


def test_passages_with_every_tenth_word_changed_are_found(spark):
    rows = []
    for i in range(60):
        words = prose(400 + i, 60).split()
        rows.append((i, f"{prose(500 + i, 40)} {' '.join(words)}"))
        words[9::10] = [f"changed{at}" for at in range(6)]
        rows.append((100 + i, f"{' '.join(words)} {prose(600 + i, 40)}"))
    found = {(row.doc_id, row.source_id) for row in repeated_passages(documents(spark, rows)).collect()}
    assert found == {(100 + i, i) for i in range(60)}


def test_benchmark_items_are_found_in_any_order(spark):
    item = prose(8, 40).split()
    moved = [*item[20:], "between", *item[:20]]
    rows = [(1, f"x {' '.join(item)} y"), (2, " ".join(moved).upper()), (3, " ".join(item[:20])), (4, None), (5, prose(9, 50))]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    found = {(row.doc_id, row.item_id): (row.coverage, row.tiles) for row in contaminated(documents(spark, rows), benchmark).collect()}
    assert found == {(1, 7): (1.0, 1), (2, 7): (1.0, 2)}
    assert contaminated(documents(spark, rows), benchmark.limit(0)).count() == 0
    assert contaminated(documents(spark, []), benchmark).count() == 0
    assert contaminated(documents(spark, [(1, "It is TOO  short"), (1, "too, short")]), benchmark).collect() == [(1, 9, 1.0, 1)]


def test_benchmark_matches_are_read_from_stored_files_alone(spark, capsys):
    benchmark = spark.createDataFrame([(7, prose(8, 40))], "item_id long, text string")
    contaminated(documents(spark, [(1, prose(8, 40))]), benchmark).explain()
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan or "FileScan parquet" in plan
    assert "Union" not in plan and "ExistingRDD" not in plan


def greedy_tiles(text: list[str], item: list[str], shortest: int) -> list[int]:
    """Lengths of the tiles found by comparing all pairs of free words, longest first."""
    tiles = []
    while True:
        longest = (0, 0, 0)
        for i in range(len(text)):
            for j in range(len(item)):
                size = 0
                while i + size < len(text) and j + size < len(item) and text[i + size] == item[j + size] != "":
                    size += 1
                longest = max(longest, (size, -i, -j))
        size, i, j = longest[0], -longest[1], -longest[2]
        if size < shortest:
            return tiles
        text[i : i + size] = item[j : j + size] = [""] * size
        tiles.append(size)


def test_tiles_equal_those_of_brute_force():
    rng = random.Random(1)
    for trial in range(200):
        letters = "ab" if trial % 2 else "abcdefgh"
        item = rng.choices(letters, k=rng.randint(1, 25))
        text = rng.choices(letters, k=rng.randint(0, 30))
        if trial % 3:
            text[5:5] = item[10:] + item[:10]
        found = list(Items([(1, " ".join(item).encode())]).covered(" ".join(text).encode()))
        tiles = greedy_tiles(text, item.copy(), min(5, len(item)))
        assert found == ([(1, sum(tiles) / len(item), len(tiles))] if tiles else [])


def test_very_long_repetitive_texts_are_tiled():
    item = [(1, b"a " * 100_000)]
    assert list(Items(item).covered(b"a " * 200_000)) == [(1, 1.0, 1)]


def test_one_row_stays_for_each_kept_document(spark):
    rows = [(1, "a"), (2, "a"), (2, "a"), (None, "b")]
    verdicts = spark.createDataFrame([(1, False), (2, True), (2, True), (None, True)], "doc_id long, kept boolean")
    assert sorted(kept_once(documents(spark, rows), verdicts).select("text", "doc_id").collect()) == [("a", 2), ("b", None)]
