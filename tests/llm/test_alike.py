"""Near duplicates, repeated passages and benchmark items, each against a brute-force version."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.made_texts import WORD, prose, shingles, table
from tripdrift.llm import graphs, jaccard_join
from tripdrift.llm.decontamination import find_contained
from tripdrift.llm.graphs import connected_components
from tripdrift.llm.jaccard_join import jaccard_components, link_sets, search_blocks, split_blocks
from tripdrift.llm.line_dedup import remove_repeated_lines


def variants(seed: int) -> list[tuple[int | None, str | None]]:
    """Texts with exact copies and copies with a few or many changed words, and odd rows."""
    rng = random.Random(seed)
    rows: list[tuple[int | None, str | None]] = []
    for _ in range(25):
        words = prose(rng, rng.choice([3, 6, 40, 120, 300]))
        for _ in range(rng.randrange(1, 6)):
            copy = list(words)
            for _ in range(rng.choice([0, 1, 2, 4, 8])):
                copy[rng.randrange(len(copy))] = rng.choice(["changed", "Words", "élan"])
            rows.append((len(rows) + 10, rng.choice([" ", "\n", " \t "]).join(copy)))
    rows += [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (5, "ONE  two"), (6, "one two three"), (7, "one two"),
             (8, None), (None, "one two"), (None, None), (10, rows[0][1])]
    return rows


def brute_components(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    smallest = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    return sorted(((i, len(s), smallest[g]) for (i, _), s, g in zip(rows, sets, group)), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_comparing_all_pairs(spark, seed):
    rows = variants(seed)
    got = jaccard_components(table(spark, rows)).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == brute_components(rows)


def test_blocks_searched_in_parts_give_the_same_components(spark, monkeypatch):
    rows = variants(3)
    monkeypatch.setattr(jaccard_join, "PART_SHINGLES", 150)
    got = jaccard_components(table(spark, rows)).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == brute_components(rows)


def test_split_blocks_give_the_same_components(spark, monkeypatch):
    rows = variants(4)
    monkeypatch.setattr(jaccard_join, "SPLIT_SHINGLES", 50)
    got = jaccard_components(table(spark, rows)).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == brute_components(rows)


def test_sets_chained_by_a_frequent_sentence_are_not_searched(spark, monkeypatch):
    """One block of sets that share half of their shingles, and two of them nearly all."""
    monkeypatch.setattr(jaccard_join, "SPLIT_SHINGLES", 1000)
    rng = np.random.default_rng(8)
    sentence = rng.integers(0, 1 << 60, 20)
    sets = [np.concatenate([sentence, rng.integers(0, 1 << 60, 20)]) for _ in range(60)]
    sets.append(np.append(sets[7][:-1], 5))
    rows = [(0, i, np.sort(s).tobytes()) for i, s in enumerate(sets)]
    left = split_blocks(spark.createDataFrame(rows, "block long, set_id long, shingles binary")).collect()
    assert {r.set_id for r in left} == {7, 60} and len({r.block for r in left}) == 1


def test_near_copies_share_their_rare_keys(spark):
    """Sets that differ in one shingle each are tied to one of them, which alone has the keys for what they share."""
    rng = np.random.default_rng(9)
    base = rng.integers(0, 1 << 60, 80)
    rows = [(0, i, np.sort(np.append(base, rng.integers(0, 1 << 60))).tobytes(), 1) for i in range(50)]
    keys = jaccard_join.rare_shingles(spark.createDataFrame(rows, "block long, set_id long, shingles binary, chunks long")).collect()
    assert {r.set_id for r in keys} == set(range(50)) and len(keys) < 50 + 81
    blocks = jaccard_join.grouped(spark.createDataFrame(keys)).collect()
    assert len(blocks) == 50 and len({r.block for r in blocks}) == 1


def test_no_documents_no_components(spark):
    assert jaccard_components(table(spark, [])).collect() == []


def test_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(5)
    base = [np.unique(rng.integers(0, 1 << 60, 40).astype(np.uint64)) for _ in range(6)]
    sets = [np.unique(np.concatenate([b[rng.random(len(b)) > 0.1], rng.integers(0, 1 << 60, 2).astype(np.uint64)]))
            for b in base for _ in range(8)]

    def groups(links):
        group = list(range(len(sets)))
        for a, b in links:
            group = [group[b] if g == group[a] else g for g in group]
        return {frozenset(i for i, g in enumerate(group) if g == h) for h in group}

    pairs = [(a, b) for a in range(len(sets)) for b in range(a)
             if 100 * len(np.intersect1d(sets[a], sets[b])) >= 75 * len(np.union1d(sets[a], sets[b]))]
    assert pairs
    assert groups(link_sets(sets, np.ones(len(sets), bool))) == groups(pairs)


def chain(length: int) -> list[np.ndarray]:
    """Sets of which only neighbours are alike enough to be linked."""
    values = np.sort(np.random.default_rng(6).integers(0, 1 << 60, 5 * length + 40).astype(np.uint64))
    return [values[5 * i : 5 * i + 40] for i in range(length)]


def test_marked_sets_are_linked_with_unmarked_ones_through_any_of_them():
    unmarked, between, last = chain(3)
    marked = np.array([False, True, True])
    assert (0, 1) in {tuple(sorted(x)) for x in link_sets([unmarked, between, last], marked)}
    assert (0, 2) in {tuple(sorted(x)) for x in link_sets([unmarked, last, between], marked)}


def test_chains_that_end_in_another_part_stay_whole(spark, monkeypatch):
    """Blocks of near copies, the last of which starts a chain; ids are such that only a block's first set is in both parts."""
    monkeypatch.setattr(jaccard_join, "PART_SHINGLES", 200)
    rng = np.random.default_rng(7)
    rows = []
    for block in range(0, 400, 10):
        sets = [rng.integers(0, 1 << 60, 40).astype(np.uint64)]
        for like, at in ((0, 0), (0, 0), (0, 0), (0, 0), (4, 5), (5, 10)):
            changed = sets[like].copy()
            changed[at : at + 5] = rng.integers(0, 1 << 60, 5)
            sets.append(changed)
        rows += [(block, 16 * (block + i), np.sort(s).tobytes()) for i, s in enumerate(sets)]
    links = search_blocks(spark.createDataFrame(rows, "block long, set_id long, shingles binary"))
    assert {(r.node, r.component) for r in connected_components(links).collect()} == {(i, 16 * block) for block, i, _ in rows}


@pytest.mark.parametrize("chunk", [20, 1_000_000])
def test_components_of_a_long_chain_and_a_star(spark, monkeypatch, chunk):
    monkeypatch.setattr(graphs, "CHUNK_EDGES", chunk)
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(300, 340)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {(r.node, r.component) for r in got} == (
        {(i, 100) for i in range(100, 161)} | {(i, 7) for i in [7, *range(300, 340)]})


def test_a_long_chain_needs_no_more_jobs_than_one_edge(spark):
    def jobs_for(edges: list[tuple[int, int]], group: str) -> int:
        spark.sparkContext.setJobGroup(group, group)
        table = spark.createDataFrame(edges, "a long, b long").coalesce(1)
        assert {r.component for r in connected_components(table).collect()} == {100}
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs_for([(i, i + 1) for i in range(100, 400)], "chain") <= jobs_for([(100, 101)], "edge")


def test_edges_are_shortened_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(graphs, "CHUNK_EDGES", 3)
    edges = [(i, i + 1) for i in range(100, 130)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long").repartition(4)).collect()
    assert {(r.node, r.component) for r in got} == {(i, 100) for i in range(100, 131)}


# --- repeated passages

def repeated_documents() -> tuple[list[tuple], list[str], list[str]]:
    rng = random.Random(11)
    passage, short = prose(rng, 70), prose(rng, 30)
    rows = [(1, " ".join(prose(rng, 60) + passage + prose(rng, 60))),
            (2, " ".join(prose(rng, 33)) + "\n" + "\n".join(passage) + "\n" + " ".join(prose(rng, 200))),
            (3, " ".join(passage)),
            (4, " ".join(prose(rng, 80) + short)),
            (5, " ".join(short + prose(rng, 80))),
            (6, None), (7, ""), (None, " ".join(passage)), (8, " ".join(prose(rng, 20) + passage + prose(rng, 9) + passage))]
    return rows, passage, short


def test_later_runs_go_and_first_ones_stay(spark):
    rows, passage, short = repeated_documents()
    got = remove_repeated_lines(table(spark, rows)).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    texts = dict(rows)
    for untouched in (1, 4, 5, 6, 7, None):
        assert (by_id[untouched].text, by_id[untouched].removed_words) == (texts[untouched], 0)
    assert (by_id[3].text, by_id[3].removed_words) == ("", 70)
    for cut, runs in ((2, 1), (8, 2)):
        words = WORD.findall(texts[cut])
        assert by_id[cut].removed_words == 70 * runs
        assert WORD.findall(by_id[cut].text) == [w for w in words if w not in set(passage)] or set(words) & set(passage)
        assert len(WORD.findall(by_id[cut].text)) == len(words) - 70 * runs
    assert by_id[1].score == "x"


def brute_removed(rows: list[tuple[int, str]]) -> dict[int, str]:
    """Words left of each text without the 50-word runs that it shares with an earlier document or place."""
    first: dict[tuple, tuple[int, int]] = {}
    left = {}
    for doc_id, text in sorted(rows):
        words, cut = text.split(), set()
        for at in range(len(words) - 49):
            doc, place = first.setdefault(tuple(words[at : at + 50]), (doc_id, at))
            if doc < doc_id or at >= place + 50:
                cut.update(range(at, at + 50))
        left[doc_id] = " ".join(w for n, w in enumerate(words) if n not in cut)
    return left


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_cut_passages_equal_comparing_all_runs(spark, seed):
    """Texts put together from a few long sentences, so that their runs overlap in many ways, and very regular ones."""
    rng = random.Random(seed)
    sentences = [prose(rng, rng.choice([12, 26, 30, 49, 50, 51, 80])) for _ in range(14)]
    rows = [(i, " ".join(w for s in rng.choices(sentences, k=rng.randrange(1, 9)) for w in s)) for i in range(60)]
    rows += [(100, "a " * 200), (101, "a b " * 40), (102, "b a " * 70 + " ".join(sentences[0] * 9)), (103, "a " * 49)]
    got = remove_repeated_lines(table(spark, rows)).collect()
    assert {r.doc_id: " ".join(r.text.split()) for r in got} == brute_removed(rows)


def test_a_passage_repeated_within_one_document_is_cut(spark):
    rng = random.Random(12)
    passage, between = prose(rng, 90), prose(rng, 40)
    got = remove_repeated_lines(table(spark, [(1, " ".join(passage + between + passage))])).first()
    assert got.text.split() == passage + between
    assert got.removed_words == 90


def test_very_common_passage_is_cut_everywhere_but_once(spark):
    rng = random.Random(13)
    passage = prose(rng, 60)
    own = {i: [f"own{i}", *prose(rng, 30)] for i in range(1, 200)}
    got = remove_repeated_lines(table(spark, [(i, " ".join(passage + words)) for i, words in own.items()])).collect()
    assert {r.doc_id: r.text.split() for r in got} == {1: passage + own[1]} | {i: own[i] for i in own if i > 1}


def test_no_documents_no_passages(spark):
    assert remove_repeated_lines(table(spark, [])).collect() == []


# --- benchmark items

def test_contained_items_equal_brute_force(spark):
    rng = random.Random(21)
    items = [(i, " ".join(prose(rng, n))) for i, n in enumerate([3, 5, 8, 12, 30, 30, 64, 100])]
    rows: list[tuple] = []
    for n in range(60):
        words = rng.choice(items)[1].split()
        for _ in range(rng.choice([0, 0, 1, 2])):
            words[rng.randrange(len(words))] = "other"
        around = rng.choice([0, 10, 400])
        rows.append((n, " ".join(prose(rng, around) + [w.upper() for w in words] + prose(rng, around))))
    rows += [(100, None), (101, ""), (None, items[4][1]), (0, rows[0][1])]
    expected = set()
    for doc_id, text in rows:
        held = shingles(text)
        for item_id, item in items:
            if (wanted := shingles(item)) and len(held & wanted) >= 0.75 * len(wanted):
                expected.add((doc_id, item_id))
    benchmark = spark.createDataFrame([*items, items[0], (50, None), (51, " ")], "item_id long, text string")
    got = find_contained(table(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected
    assert len(got) == len(expected)
    assert find_contained(table(spark, []), benchmark).collect() == []
    assert find_contained(table(spark, rows), benchmark.limit(0)).collect() == []
