"""Rearranged, audited and packed documents, against SQL, plain Python and the tokenizer library."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from branchwise.llm import queries
from branchwise.llm.fill_in_middle import TokenIndex, rearranged, restored
from branchwise.llm.filter_audit import audited
from branchwise.llm.packing import END_ID, packed
from branchwise.llm.sql import statement
from tests.compare import assert_same
from tests.llm.helpers import documents, prose

LABELS = "doc_id long, quality int, toxic int, text string"
#: Texts with white space of all kinds, joined scripts, marks, digits and contractions, made up for the tests.
ODD_TEXTS = [
    "",
    None,
    " ",
    "\n\n\t x",
    "we'll  don't  stop,\x1cnow !\r\n",
    "é😀漢字x²3ß·áb½",
    "<|endoftext|> is text",
    "a" * 3000,
    "word " * 3000,
]


@pytest.fixture(scope="module")
def corpus(medium_dir):
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{medium_dir}/{name}.parquet')")
    return con


@pytest.mark.parametrize("job", ["rearranged_documents", "filter_interactions"])
def test_jobs_against_statements(spark, medium_dir, corpus, job):
    assert_same(getattr(queries, job)(spark, medium_dir), corpus, statement(job))


def test_token_index_finds_every_place():
    text = ("one, two;" + "x" * 700 + "!" * 900 + "é \n" * 50 + prose(4, 3000)).encode()
    places = [i for i, byte in enumerate(text) if byte & 0xC0 != 0x80 and not (i and text[i - 1 : i + 1].isalpha() and text[i - 1 : i + 1].isascii())]
    index = TokenIndex(text)
    assert [index.place(rank) for rank in range(index.count + 1)] == [*places, len(text)]
    assert len(index.lines) < index.count / 50


def test_rearranged_texts_come_back(spark):
    marked = ["keep <P> this", "a<" * 40, ">S><M" * 9, prose(1, 50)]
    texts = [*ODD_TEXTS, *marked]
    rows = [(number, text) for number, text in enumerate(texts * 9)]
    found = rearranged(documents(spark, [*rows, rows[-1], (None, "no id")]))
    back = found.withColumn("back", restored(F.col("form"), F.col("output"))).collect()
    assert Counter((row.doc_id, row.back) for row in back) == Counter((i, text or "") for i, text in [*rows, rows[-1], (None, "no id")])
    assert {row.form for row in back} == {"plain", "psm", "spm"}
    assert all(row.form == "plain" for row in back if not row.back or "<P>" in row.back)
    assert rearranged(documents(spark, [])).count() == 0


def test_audit_of_odd_rows_against_plain_python(spark):
    clean = prose(7, 400)
    rows = [(1, clean), (2, clean), (9, clean), (3, None), (4, ""), (5, "A# " * 300), (6, prose(8, 300)), (6, prose(8, 300)), (None, clean), (None, None)]
    labels = spark.createDataFrame([(2, 1, 0, "x"), (5, 0, 1, "x"), (6, None, None, "x"), (77, 1, 1, "x"), (None, 1, 1, "x")], LABELS)
    fails = {1: "", 2: "E", 9: "E", 3: "A", 4: "AE", 5: "BCD", 6: "", None: ""}
    failing = [*fails.values(), "A"]  # one more row without an id, which has no text
    found = audited(documents(spark, rows), labels).collect()
    assert len(found) == 600
    removals = Counter()
    expected = {}
    for order in permutations("ABCDE"):
        left = failing
        for step, own in enumerate(order, 1):
            kept = [letters for letters in left if own not in letters]
            removals[own] += len(left) - len(kept)
            expected["".join(order), step] = (len(kept), len(left) - len(kept), sum(own in letters for letters in failing) - len(left) + len(kept))
            left = kept
    assert {(row.filter_order, row.step): (row.kept, row.removed, row.redundant) for row in found} == expected
    assert all(row.shapley == removals[row.filter_order[row.step - 1]] for row in found)
    assert all(row.unique_fails == failing.count(row.filter_order[row.step - 1]) for row in found)
    assert {row.good_lost for row in found if row.filter_order[row.step - 1] == "E"} == {1}
    assert audited(documents(spark, []), labels).count() == 0


def test_packed_pieces_hold_the_library_s_ids(spark):
    tokenizer = Tokenizer.from_str(queries.byte_tokenizer())
    tokenizer.encode_special_tokens = True
    rows = [*enumerate(ODD_TEXTS), *((100 + n, prose(n, n * 7)) for n in range(60))]
    table = documents(spark, rows).repartition(5)
    pieces = packed(table, queries.byte_tokenizer(), length=64, most_open=3).collect()
    texts, windows = defaultdict(dict), defaultdict(list)
    for piece in pieces:
        assert len(piece.ids) == 4 * piece.length
        texts[piece.doc_id][piece.start] = np.frombuffer(piece.ids, "<u4").tolist()
        windows[piece.sequence_id].append((piece.offset, piece.length))
    for doc_id, text in rows:
        joined = [number for start in sorted(texts[doc_id]) for number in texts[doc_id][start]]
        assert joined == [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        assert {piece.doc_tokens for piece in pieces if piece.doc_id == doc_id} == {len(joined)}
    sizes = []
    for window in windows.values():
        ends = [0]
        for offset, length in sorted(window):
            assert offset == ends[-1]
            ends.append(offset + length)
        sizes.append(ends[-1])
    assert all(size & (size - 1) == 0 and size <= 64 for size in sizes)
    assert sum(size < 64 for size in sizes) <= 6


def test_packing_of_repeated_rows_and_an_empty_table(spark):
    pieces = packed(documents(spark, [(1, "same"), (1, "same"), (None, None)]), queries.byte_tokenizer()).collect()
    assert sorted((piece.doc_id is None, piece.doc_tokens) for piece in pieces) == [(False, 2), (False, 2), (True, 1)]
    assert packed(documents(spark, []), queries.byte_tokenizer()).count() == 0


def test_digests_of_packed_and_rearranged_documents(spark, small_dir):
    texts = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    tokenizer = Tokenizer.from_str(queries.byte_tokenizer())
    ids = {doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, END_ID] for doc_id, text in texts.items()}
    for piece in queries.packed_sequences(spark, small_dir).collect():
        part = np.array(ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4").tobytes()
        assert piece.ids_crc32 == zlib.crc32(part)
    for row in queries.rearranged_documents(spark, small_dir).collect():
        assert row.restored_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
