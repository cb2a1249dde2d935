"""Near-duplicates, line removal, decontamination and shards against brute force on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from linkflow.llm import components, cover_tree, decontamination, line_dedup, sharding, simhash


def groups(ids, linked):
    """Smallest reachable id of each id, by repeated passes over all pairs."""
    of = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and of[a] != of[b]:
                    of[a] = of[b] = min(of[a], of[b])
                    changed = True
    return of


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2), (3, 2), (None, 1)]
    found = components.connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    assert {r["id"]: r["component"] for r in found} == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 130)}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "One two  three\tfour five six".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert simhash.fingerprint(b"One two  three\tfour five six") == want
    assert simhash.fingerprint(b"Two words") == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(b" \n") == 0


@pytest.mark.parametrize("block_rows", [1_000_000, 7])
def test_fingerprint_links_connect_all_pairs_within_the_distance(spark, block_rows):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for p in list(prints)[:40]:
        for _ in range(4):  # near ones, some beyond the distance
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 7))))
    prints = dict(enumerate(sorted(prints)))
    df = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in prints.items()], "id long, fingerprint long")
    links = simhash.fingerprint_links(df, 4, block_rows)
    got = {r["id"]: r["component"] for r in components.connected_components(links).collect()}
    want = groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {i: got.get(i, i) for i in prints} == want


def test_near_duplicates_keep_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(5, text, "x"), (2, text + " end", "x"), (5, text, "x"), (7, None, "x"), (6, "", None), (9, "other text", "x"), (None, text, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = sorted((str(r["doc_id"]), r["component_id"]) for r in simhash.near_duplicates(docs).collect())
    assert found == [("2", 2), ("5", 2), ("5", 2), ("6", 6), ("7", 6), ("9", 9), ("None", 2)]
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 6, 9]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    text, other = (" ".join(f"{w}{i}" for i in range(300)) for w in "wv")
    rows = [(2, text), (2, text), (2, f"{text} end"), (5, text), (None, "a text of its own"), (None, other), (None, other)]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((str(r["doc_id"]), r["text"][:2]) for r in kept.collect()) == [("2", "w0"), ("None", "a "), ("None", "v0")]


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(30, 8))
    x = np.vstack([base, *(base[:20] + rng.normal(scale=s, size=(20, 8)) for s in (0.05, 0.3, 0.6)), base[:3], 2 * base[:3]])
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [1.0, None], [float("inf")] * 8]
    rows = [(i, v) for i, v in enumerate([*x.tolist(), *odd])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    want = groups(range(len(x)), lambda a, b: near[a, b])
    for row in cover_tree.near_embeddings(df).collect():
        i = row["vec_id"]
        links, group = (near[i].sum() - 1, want[i]) if i < len(x) else (0, i)
        assert (row["n_links"], row["component_id"], row["kept"]) == (links, group, group == i)
    assert cover_tree.near_embeddings(df.limit(0)).count() == 0


def test_cover_tree_leaves_out_far_balls():
    rng = np.random.default_rng(6)
    x = np.repeat(rng.normal(size=(100, 32)), 20, axis=0) + rng.normal(scale=0.15, size=(2000, 32))
    x = np.vstack([x, x[0] + rng.normal(scale=1e-9, size=(50, 32))])  # balls without a radius to speak of
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    np.fill_diagonal(near, False)
    within = cover_tree.Comparison(x, np.ones(len(x), int), 0.9)
    tree = within.tree(np.arange(len(x)))
    within.walk(tree, tree)
    assert within.links.tolist() == near.sum(axis=1).tolist()
    assert within.measured < 0.05 * len(x) ** 2
    between = cover_tree.Comparison(x, np.full(len(x), 3), 0.9)
    between.walk(between.tree(np.arange(0, len(x), 2)), between.tree(np.arange(1, len(x), 2)))
    assert between.links[::2].tolist() == (3 * near[::2, 1::2].sum(axis=1)).tolist()
    assert between.links[1::2].tolist() == (3 * near[1::2, ::2].sum(axis=1)).tolist()


def test_blocks_and_cells_lose_no_link(spark):
    rng = np.random.default_rng(5)
    x = np.repeat(rng.normal(size=(12, 6)), 20, axis=0) + rng.normal(scale=0.1, size=(240, 6))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    df = spark.createDataFrame([(i, v, 1) for i, v in enumerate(x.tolist())], "id long, unit array<double>, copies long")
    counts = np.zeros(len(x), int)
    for row in cover_tree.similar_links(df, 0.9, block_rows=30).collect():
        counts[row["a"]] += row["n"]
    assert counts.tolist() == ((x @ x.T >= 0.9).sum(axis=1) - 1).tolist()


def test_boilerplate_lines_go_but_for_one_copy(spark):
    line, other = "this line stands on many sites", "this line stands on two sites"
    rows = [
        (1, f"{line}\nfirst", "a"), (2, f"own words\n {line}", "b"), (3, f"{line}\t\r", "c"), (4, f"{other}\nshort one", "a"),
        (5, f"{other}\nshort one", "b"), (6, "short one", "c"), (7, None, "d"), (8, "", None), (3, line, "c"), (None, line, "e"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    clean = line_dedup.remove_boilerplate(docs.selectExpr("*", "'x' as lines", "'y' as doc"))
    got = sorted((str(r["doc_id"]), r["text"], r["n_lines_removed"]) for r in clean.where("doc_id is null or doc_id <= 3").collect())
    assert got == [("1", f"{line}\nfirst", 0), ("2", "own words", 1), ("3", "", 1), ("3", "", 1), ("None", line, 0)]
    rest = {r["doc_id"]: r["text"] for r in clean.where("doc_id > 3").collect()}
    assert rest == {r[0]: r[1] for r in rows if r[0] and r[0] > 3}
    assert line_dedup.remove_boilerplate(docs.limit(0)).count() == 0


def test_short_boilerplate_lines_go_from_more_sites_on(spark):
    rows = [(i, f"text {i}\n\nAll rights reserved.\n{'On three.' if i < 3 else ''}", f"s{i}") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_boilerplate(docs).collect()}
    assert got == {0: rows[0][1], 1: "text 1\n\nOn three.", 2: "text 2\n\nOn three.", 3: "text 3\n\n"}


def naive_hits(words, items, window=10):
    hit, met = set(), set()
    for item, content in items:
        size = min(window, len(content))
        for i in range(len(content) - size + 1) if size else ():
            for at in range(len(words) - size + 1):
                if words[at : at + size] == content[i : i + size]:
                    hit.update(range(at, at + size))
                    met.add(item)
    return hit, met


def test_automaton_finds_what_all_windows_find():
    rng = random.Random(6)
    for _ in range(150):
        text = lambda n: rng.choices([b"a", b"b", b"c"], k=n)
        items = [(str(i), text(rng.choice([0, 2, 4, 7, 12]))) for i in range(4)]
        automaton = decontamination.ItemAutomaton([(i, b" ".join(w)) for i, w in items], window=5)
        words = text(40)
        spans, met = automaton.scan(words)
        want = naive_hits(words, items, 5)
        assert ({p for a, b in spans for p in range(a, b + 1)}, met) == want


def test_benchmark_passages_are_cut_out(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 5)  # each item in an automaton of its own
    item = "What is the name of the river that runs through Paris?"
    items = spark.createDataFrame([(1, item), (2, "short, one"), (3, None), (None, "x"), (4, "")], "item_id long, text string")
    clean = " ".join(f"word{i}" for i in range(30))
    rows = [(1, clean), (2, f"{clean}: {item.upper()} {clean}"), (3, item), (4, None), (5, ""), (6, f"{clean} SHORT one!"), (1, clean)]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, spans string")
    got = sorted((r["doc_id"], r["text"] or "") for r in decontamination.remove_benchmark_text(docs, items).collect())
    assert got == [(1, clean), (1, clean), (2, f"{clean}: ? {clean}"), (4, ""), (5, ""), (6, f"{clean} !")]
    found = {r["doc_id"]: r["items"] for r in decontamination.find_items(docs, items).collect()}
    assert found == {1: [], 2: ["1"], 3: ["1"], 4: [], 5: [], 6: ["2"]}
    assert decontamination.remove_benchmark_text(docs, items.limit(0)).count() == len(rows)


@pytest.mark.parametrize("rows_per_bucket", [50_000, 9])
def test_shards_have_exact_sizes_and_gapless_slots(spark, rows_per_bucket):
    rows = [(i if i % 7 else None, "x", "old") for i in range(205)]
    df = spark.createDataFrame(rows, "doc_id long, bucket string, shard string")
    deal = lambda seed: sorted(map(tuple, sharding.shuffle_into_shards(df, shards=4, seed=seed, rows_per_bucket=rows_per_bucket).collect()), key=str)
    dealt = deal(1)
    slots = [sorted(r[3] for r in dealt if r[2] == s) for s in range(4)]
    assert slots == [list(range(n)) for n in (52, 51, 51, 51)]
    assert deal(1) == dealt and deal(2) != dealt
    assert sharding.shuffle_into_shards(df.limit(0)).count() == 0


def test_matrix_rows_follow_the_hypergeometric_law():
    draws = [sharding.hypergeometric(30, 50, 20, rng) for rng in [random.Random(7)] for _ in range(20_000)]
    assert np.mean(draws) == pytest.approx(7.5, abs=0.05)
    assert np.var(draws) == pytest.approx(20 * 3 / 8 * 5 / 8 * 60 / 79, abs=0.1)
    assert 0 <= sharding.hypergeometric(10**10, 15 * 10**10, 10**6, random.Random(8)) <= 10**6
    matrix = sharding.communication_matrix([5, 0, 17], [8, 7, 7], seed=1)
    assert [sum(r) for r in matrix] == [5, 0, 17] and [sum(c) for c in zip(*matrix)] == [8, 7, 7]
