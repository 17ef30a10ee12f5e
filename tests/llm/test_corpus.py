"""Sharding, packing, toxicity scores, and the stages that prepare a corpus."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tests.llm.made_texts import prose, table
from tripdrift.llm.packing import END_OF_DOCUMENT, first_fit_decreasing, pack_documents, tokenize
from tripdrift.llm.sharding import shard_by_bytes
from tripdrift.llm.textblocks import text_blocks
from tripdrift.llm.toxicity import held_out, learn_weights, score


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


ODD_ROWS = [(900, None), (901, ""), (None, "no id"), (None, None), (0, "again"), (0, "again")]


# --- shards

def test_shards_are_contiguous_balanced_and_gapless(spark):
    rng = random.Random(41)
    rows = [(n, "é" * rng.randrange(200)) for n in range(2000)] + ODD_ROWS
    got = shard_by_bytes(table(spark, rows).repartition(7), 8).collect()
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.size, r.text_crc32) for r in got) == sorted(
        (i is not None, i or 0, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    shards = defaultdict(list)
    for r in got:
        shards[r.shard].append(r)
    assert sorted(shards) == list(range(8))
    target = sum(r.size for r in got) / 8
    for held in shards.values():
        assert sorted(r.slot for r in held) == list(range(len(held)))
        assert abs(sum(r.size for r in held) - target) <= 401
    ids = [r.doc_id for k in range(8) for r in sorted(shards[k], key=lambda r: r.slot) if r.doc_id is not None]
    assert ids == sorted(ids)


def test_no_documents_no_shards(spark):
    assert shard_by_bytes(table(spark, []), 8).collect() == []


# --- packing

def test_pieces_hold_all_tokens_in_places_of_their_own(spark, tokenizer_file):
    rng = random.Random(42)
    rows = [(n + 1, rng.choice([" ", "\n"]).join(prose(rng, rng.choice([3, 50, 700])) + ["Größe,", "\x1d", "don't", "[PAD]", "a<|endoftext|>b", "😀"])) for n in range(60)]
    rows += ODD_ROWS
    reference = Tokenizer.from_file(tokenizer_file)
    expected = sorted((i is not None, i or 0, [*reference.encode(t or "", add_special_tokens=False).ids, END_OF_DOCUMENT]) for i, t in rows)

    pieces = tokenize(table(spark, rows), tokenizer_file).collect()
    whole = defaultdict(lambda: defaultdict(list))
    for p in pieces:
        whole[p.doc_id][p.start].append(np.frombuffer(p.ids, "<u4").tolist())
    single = [(i, ids) for seen, i, ids in expected if seen and sum(j == i for _, j, _ in expected) == 1]
    for i, ids in single:
        assert sum((x for at in sorted(whole[i]) for x in whole[i][at]), []) == ids

    packed = pack_documents(table(spark, rows), tokenizer_file, with_ids=True).collect()
    assert all(zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length for r in packed)
    crc = {(i, at): zlib.crc32(np.array(ids[at : at + 2048], "<u4").tobytes()) for i, ids in single for at in range(0, len(ids), 2048)}
    assert {(r.doc_id, r.start): r.ids_crc32 for r in packed if (r.doc_id, r.start) in crc} == crc
    assert sum(r.length for r in packed) == sum(len(ids) for *_, ids in expected)
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


def test_first_fit_decreasing_equals_trying_every_bin():
    rng = np.random.default_rng(43)
    for n in (0, 1, 2, 3, 200):
        sizes = rng.integers(1, 101, n)
        free, expected = [], np.zeros(n, int)
        for item in np.argsort(-sizes, kind="stable"):
            at = next((k for k, room in enumerate(free) if room >= sizes[item]), len(free))
            if at == len(free):
                free.append(100)
            free[at] -= sizes[item]
            expected[item] = at
        assert first_fit_decreasing(sizes, 100)[0].tolist() == expected.tolist()


def test_no_documents_no_pieces(spark, tokenizer_file):
    assert pack_documents(table(spark, []), tokenizer_file).collect() == []


# --- toxicity

def toxic_rows(n: int) -> tuple[list[tuple], list[tuple]]:
    """Made-up texts; the toxic ones hold two stand-in words side by side."""
    rng = random.Random(44)
    rows, labels = [], []
    for i in range(n):
        words, toxic = prose(rng, 60), int(rng.random() < 0.3)
        for _ in range(3):
            at = rng.randrange(59)
            words[at : at + 2] = ["vile", "grubble"] if toxic else ["kind", "flower"]
        rows.append((i, " ".join(words)))
        labels.append((i, None, toxic))
    return rows, labels


def test_held_out_documents_are_judged_right(spark):
    rows, labels = toxic_rows(1200)
    known = spark.createDataFrame([*labels, (None, None, 1), (5, None, None)], "doc_id long, quality int, toxic int")
    documents = table(spark, rows + ODD_ROWS)
    got = score(documents, learn_weights(documents, known)).withColumn("held_out", held_out()).collect()
    assert len(got) == len(rows) + len(ODD_ROWS)
    assert all(0 <= r.score <= 1 for r in got)
    truth = {i: toxic for i, _, toxic in labels if i}
    judged = [(r.score >= 0.3) == truth[r.doc_id] for r in got if r.held_out and r.doc_id in truth]
    assert len(judged) > 200 and sum(judged) / len(judged) > 0.95
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in got if r.doc_id is not None)


def test_labels_of_held_out_documents_change_nothing(spark):
    rows, labels = toxic_rows(300)
    turned = [(i, q, 1 - t if zlib.crc32(str(i).encode()) % 4 == 2 else t) for i, q, t in labels]
    both = [learn_weights(table(spark, rows), spark.createDataFrame(x, "doc_id long, quality int, toxic int")) for x in (labels, turned)]
    assert sorted(both[0]) == sorted(both[1])


def test_without_labels_all_scores_are_even(spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    documents = table(spark, [(1, "some text"), (2, None)])
    assert [r.score for r in score(documents, learn_weights(documents, none)).collect()] == [0.5, 0.5]


# --- stages


def test_reading_texts_gives_freed_memory_back():
    def resident() -> int:
        with open("/proc/self/statm", encoding="ascii") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    arrays = [np.ones(10_000) for _ in range(2_000)]  # 160 MB in pieces too small to be freed on their own
    last = arrays.pop()
    full = resident()
    del arrays
    assert len(list(text_blocks(pa.array(["a text"])))) == 1
    assert full - resident() > 100_000_000
    assert len(last)
