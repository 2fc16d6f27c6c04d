"""Grouping of similar texts, repeated passages and sharding, against plain versions. All texts are made up."""

import random
import zlib
from collections import defaultdict
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbside.llm import set_join
from curbside.llm.components import connected_components
from curbside.llm.packing import best_fit_decreasing, pack_evenly, shard_by_size
from curbside.llm.passages import PassageConfig, compact_windows, match_passages, repeated_passages
from curbside.llm.set_join import JoinConfig, drop_similar_texts, segment_keys, similar_texts

ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "One two"), (5, "one  TWO"), (5, "one two"), (None, "one two"), (None, None), (7, "x" * 50_000), (7, "x" * 50_000), (8, "a b c d")]


def _words(text):
    return (text or "").lower().split()


def _sets(rows, width):
    out = []
    for _, text in rows:
        words = _words(text)
        out.append(frozenset(zip(*(words[k:] for k in range(width)))) if len(words) >= width else frozenset([tuple(words)] if words else []))
    return out


def _expected(rows, width, percent):
    sets, root = _sets(rows, width), list(range(len(rows)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root[find(a)] = find(b)
    ids = defaultdict(list)
    for k, (number, _) in enumerate(rows):
        ids[find(k)].append(number)
    smallest = {k: min((i for i in v if i is not None), default=None) for k, v in ids.items()}
    return sorted(((rows[k][0], len(sets[k]), smallest[find(k)]) for k in range(len(rows))), key=str)


def _family(count, seed=5):
    draw, base = random.Random(seed), [f"w{k}" for k in range(150)]
    for number in range(count):
        words = list(base)
        for _ in range(draw.choice(range(7))):
            at, kind = draw.randrange(len(words)), draw.random()
            words[at : at + (kind < 0.8)] = [] if 0.6 < kind < 0.8 else [f"x{draw.randrange(6)}"]
        yield number, " ".join(words)


@pytest.mark.parametrize("config", [JoinConfig(3, 90), JoinConfig(3, 90, pair_cost=1e12), JoinConfig(5, 80)])
def test_groups_equal_all_pairs(spark, config):
    rows = [*ODD, *((100 + k, text) for k, text in _family(150))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = similar_texts(frame, config=config).select("id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found), key=str) == _expected(rows, config.width, config.percent)


def test_near_copies_are_not_compared_pair_by_pair(spark, monkeypatch):
    draw, base, compared = random.Random(8), [f"w{k}" for k in range(150)], []
    rows = []
    for number in range(400):
        words = list(base)
        for at in draw.sample(range(150), draw.randrange(12)):
            words[at] = f"new{number}-{at}"
        rows.append((number, " ".join(words)))

    def with_sets(pairs, sets):
        compared.append(pairs.count())
        return join(pairs, sets)

    join = set_join._with_sets
    monkeypatch.setattr(set_join, "_with_sets", with_sets)
    found = similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).select("id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found), key=str) == _expected(rows, 5, 80)
    assert sum(compared) < 5 * len(rows)


def test_no_link_is_lost_between_sets_with_one_centre(spark):
    draw = random.Random(3)
    sets = [set(range(40))]
    for _ in range(250):
        near = set(draw.choice(sets[-20:]))
        near -= set(draw.sample(sorted(near), draw.randrange(len(near) // 5)))
        sets.append(near | {draw.randrange(90) for _ in range(draw.randrange(9))})
    frame = spark.createDataFrame([(key, sorted(s)) for key, s in enumerate(sets)], "key long, shingles array<long>")
    centre = 125
    pairs = spark.createDataFrame([(centre, key) for key in range(len(sets)) if key != centre], "a long, b long")
    linked = lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    found = set(map(tuple, set_join._partners(set_join._compare_with_centres(pairs, frame, 80), 80).collect()))
    others = [key for key in range(len(sets)) if key != centre]
    expected = {(a, b) for a in others for b in others if a < b and linked(a, b) and not (linked(a, centre) and linked(b, centre))}
    assert len(expected) > 100 and expected <= found


def test_one_row_of_each_group_stays(spark):
    frame = spark.createDataFrame([(*row, "mine") for row in ODD], "doc_id long, text string, key string")
    kept = drop_similar_texts(frame)
    assert kept.columns == ["doc_id", "text", "key"]
    rows = sorted(((r.doc_id, (r.text or "")[:9]) for r in kept.collect()), key=str)
    assert rows == sorted([(1, ""), (2, ""), (3, " \n\t"), (4, "One two"), (None, ""), (7, "x" * 9), (8, "a b c d")], key=str)


def test_an_empty_table_has_no_groups(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert similar_texts(frame).count() == drop_similar_texts(frame).count() == repeated_passages(frame).count() == shard_by_size(frame, 3).count() == 0


def test_components_of_a_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 130)] + [(5, 5)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {k: 0 for k in range(21)} | {k: 100 for k in range(100, 130)}


def test_every_passage_lies_in_one_window():
    values = np.array(random.Random(3).choices(range(40), k=120), dtype=np.uint64)
    windows = compact_windows(values, 7)
    for a in range(len(values)):
        for b in range(a + 6, len(values)):
            low = values[a : b + 1].min()
            assert sum(left <= a and b <= right and values[c] == low for left, c, right in windows) == 1


def test_repeated_passages_are_found_and_others_left_alone(spark):
    draw = random.Random(11)
    text = lambda count: [f"v{draw.randrange(10**6)}" for _ in range(count)]
    shared, short = text(55), text(30)
    changed = [*shared[:27], "other", *shared[28:]]
    rows = [(1, text(40) + shared + text(90)), (2, text(300) + shared), (3, changed + text(70)), (4, text(80) + short), (5, short + text(80)), (6, text(200)), (7, None), (8, [])]
    frame = spark.createDataFrame([(k, None if w is None else " ".join(w)) for k, w in rows], "doc_id int, text string")
    found = repeated_passages(frame, config=PassageConfig()).collect()
    assert {r.id for r in found} | {r.source_id for r in found} == {1, 2, 3}
    exact = [r for r in found if {r.id, r.source_id} == {1, 2}]
    assert all(r.end - r.start == 55 and r.similarity == 1 for r in exact)


def test_similar_passages_rarely_share_too_few_signatures():
    config, similarity = PassageConfig(), 0.8
    missed = sum(comb(config.functions, k) * similarity**k * (1 - similarity) ** (config.functions - k) for k in range(config.agree))
    assert missed < 0.0002


def test_another_copy_of_a_line_breaks_up_no_passage():
    draw = np.random.default_rng(5)
    new = lambda count: draw.integers(0, 2**63, count, dtype=np.uint64)
    passage, config = new(46), PassageConfig()
    line = passage[20:26]
    # The line stands before the passage too; in the second source the passage has it changed.
    for source, shift in ((np.concatenate([new(30), line, new(24), passage, new(50)]), 60), (np.concatenate([line, new(200), passage[:20], new(2), passage[22:], new(9)]), 206)):
        found = list(match_passages(np.concatenate([new(70), passage, new(40)]), source, config))
        assert [m[:4] for m in found] == [(70, 116, shift, shift + 46)]
    assert len(list(match_passages(np.repeat(line[:1], 5000), np.repeat(line[:1], 5000), config))) == 1


def test_partial_quotes_keep_no_passages_apart(spark):
    draw = random.Random(12)
    text = lambda count: [f"v{draw.randrange(10**6)}" for _ in range(count)]
    rows = []
    for group in range(0, 80, 4):
        shared = text(60)
        rows += [(group, text(150) + shared + text(90)), (group + 1, text(90) + shared + text(170)), (group + 2, text(20) + shared[:40]), (group + 3, shared[20:] + text(20))]
    found = repeated_passages(spark.createDataFrame([(k, " ".join(w)) for k, w in rows], "doc_id int, text string")).collect()
    assert {(r.source_id, r.id) for r in found} == {(group, group + 1) for group in range(0, 80, 4)}
    assert all(r.end - r.start == 60 for r in found)


def test_packing():
    assert best_fit_decreasing([5, 4, 3, 2, 9], 9) == [1, 1, 2, 2, 0]
    assert best_fit_decreasing([20, 1], 9) == [0, 1]
    draw = random.Random(2)
    sizes = [draw.randrange(1, 90) for _ in range(500)]
    loads = np.bincount(pack_evenly(sizes, 7), weights=sizes, minlength=7)
    assert loads.max() - loads.min() <= 7


def test_shards_are_even_and_keep_equal_texts_together(spark):
    draw = random.Random(4)
    texts = ["same é"] * 40 + ["w" * draw.randrange(200) for _ in range(2000)] + [None, ""]
    found = shard_by_size(spark.createDataFrame([(k % 900, t) for k, t in enumerate(texts)], "doc_id long, text string"), 4).collect()
    loads, slots = defaultdict(int), defaultdict(list)
    for row in found:
        loads[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert len(found) == len(texts) and max(loads.values()) - min(loads.values()) < 0.01 * sum(loads.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in found if r.text_crc32 == zlib.crc32("same é".encode())}) == 1


@pytest.mark.parametrize("config", [JoinConfig(3, 90), JoinConfig(5, 80)])
def test_linked_sets_share_more_keys_than_they_may_leave_out(config):
    draw = np.random.default_rng(8)
    for size in [*range(4, 60), 100, 257, 1000, 3000]:
        for kept_part in (0.0, 0.5, 1.0):
            base = draw.integers(0, 2**63, size, dtype=np.uint64)
            # As many differences as a link allows, split between shingles that are lost and that are new.
            lost = int(kept_part * size * (100 - config.percent) // 100)
            new = (size - lost) * 100 // config.percent - size
            other = np.concatenate([base[lost:], draw.integers(0, 2**63, max(new, 0), dtype=np.uint64)])
            if 100 * (size - lost) < config.percent * (size + max(new, 0)) or lost + max(new, 0) == 0:
                continue
            left, right = (segment_keys(np.unique(s), 10**6, config) for s in (base, other))
            assert any(len(np.intersect1d(a, b)) > max(spare_a, spare_b) for spare_a, a in left for spare_b, b in right)
