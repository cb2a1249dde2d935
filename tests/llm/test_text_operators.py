"""URL rules, byte-level BPE, language, toxicity and language-model scores on small made-up rows."""

from __future__ import annotations

import base64
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.testing import assertDataFrameEqual

from linkflow.llm import byte_bpe, class_lm, language_id, toxicity, url_filter

ODD_TEXTS = [None, "", " \n\t", "the the the", "ÄÖ ß 🎈 x", "a" * 50_000, "the the the"]


def docs_of(spark, texts, **extra):
    rows = [(i, t, *extra.values()) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string" + "".join(f", {c} string" for c in extra))


def test_longest_url_rule_decides(spark):
    rules = [("com", "/", "allow"), ("a.com", "/x/", "block"), ("www.a.com", "/x/", "allow"), ("net", "/y", "block")]
    cases = {
        "http://A.com/x/1?q#f": ("a.com", "/x/1", "a.com/x/", "block"),
        "https://www.a.com/x/": ("www.a.com", "/x/", "www.a.com/x/", "allow"),
        "https://ba.com/x/": ("ba.com", "/x/", "com/", "allow"),
        "https://b.net/yes": ("b.net", "/yes", "net/y", "block"),
        "http://a.com?x": ("a.com", "", None, "allow"),
        f"http://{'b.' * 5000}a.com/x/": ("b." * 5000 + "a.com", "/x/", "a.com/x/", "block"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    df = spark.createDataFrame([(u, "old") for u in cases], "url string, rule string")
    got = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(df, rules).collect()}
    assert got == cases
    assert url_filter.judge_urls(df.limit(0), rules).count() == 0
    assert {r["verdict"] for r in url_filter.judge_urls(df, []).collect()} == {"allow"}


def test_equal_digests_are_told_apart_by_their_strings():
    index = url_filter.RuleIndex(np.frombuffer(url_filter.RuleIndex.pack([("a", "/", "block"), ("b", "/", "allow")]), np.uint8))
    index.keys = np.full(2, index.keys[0])  # as if both rules had one digest
    assert index.decide(["a"], ["/"])[0] in (["a/"], [None])
    assert index.decide(["c"], ["/"]) == ([None], [None])


@pytest.fixture(scope="module")
def encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={}), ranks


def test_tokens_equal_the_public_encoder(spark, encoding):
    rng = random.Random(1)
    texts = [*ODD_TEXTS, *("".join(rng.choices("abcdeé thn'19\n", k=n)) for n in (3, 40, 900))]
    docs = docs_of(spark, texts, n_tokens="old")
    df = byte_bpe.decode(byte_bpe.encode(docs))
    assertDataFrameEqual(byte_bpe.encode_and_decode(docs).select(df.columns), df)
    for row in df.collect():
        ids = np.frombuffer(row["token_ids"], "<u4").tolist()
        assert ids == encoding[0].encode_ordinary(row["text"] or "")
        assert row["n_tokens"] == len(ids) and row["decoded"] == (row["text"] or "").encode()


def test_repeated_merges_go_from_the_left(encoding):
    codec = byte_bpe.Codec(encoding[1])
    pieces = ["aaaaaaa", "ababababa", "xyxyxyx" * 40, "th", "er"]
    expected = [byte_bpe.pack(encoding[0].encode_ordinary(piece)) for piece in pieces]
    assert codec.merge([piece.encode() for piece in pieces]) == expected
    assert [codec.merge([piece.encode()]) for piece in pieces] == [[ids] for ids in expected]
    assert codec.merge([]) == []


def test_forgotten_pretokens_are_encoded_again(encoding):
    codec = byte_bpe.Codec(encoding[1])
    codec.remembered = 3
    texts = ["abcxyz qqzzk", "zxzx" * 30, "", "qqzzk abcxyz 🎈é"] * 50
    assert codec.encode(texts) == [byte_bpe.pack(encoding[0].encode_ordinary(text)) for text in texts]


def test_language_is_found_from_text_markup_and_host(spark):
    english, german = "the cat and the dog are in the house", "der Hund und die Katze sind in dem Haus"
    labelled = spark.createDataFrame([(english, "en"), (german, "de"), (None, "de"), ("x", None)], "text string, lang string")
    model = language_id.fit_text_model(labelled)
    rows = [(1, "the dog", "a.uk", "en"), (2, "die Katze", "b.de", None), (3, "", "b.de", "de"), (4, None, None, None)]
    rows += [(i, german, "b.de", "de") for i in range(5, 12)] + [(12, "in", "b.de", "de")]
    df = spark.createDataFrame(rows, "page_id long, text string, host string, declared string")
    find = lambda df, model: language_id.identify(df, model, "page_id", df["text"], df["host"], df["declared"])
    got = {r["page_id"]: (r["language"], r["accepted"]) for r in find(df, model).collect()}
    assert got[1] == ("en", True) and got[2] == ("de", True)
    assert got[3] == got[4] == (None, False)
    assert got[12] == ("de", True)  # the word is in both languages, the host is German
    assert find(df.limit(0), model).count() == 0
    none = language_id.fit_text_model(labelled.limit(0))
    assert {r["language"] for r in find(df, none).collect()} == {None}


def test_page_markup_is_read(spark):
    html = '<!DOCTYPE html><HTML class="x" lang="DE-at"><script>var p = "<p>";</script><p>Ein&nbsp;Haus</p>'
    page = spark.createDataFrame([(html,), (None,)], "html string")
    rows = page.select(language_id.declared_language(page["html"]), language_id.page_text(page["html"])).collect()
    assert rows[0][0] == "de" and rows[0][1].split() == ["Ein", "Haus"]
    assert tuple(rows[1]) == (None, None)


def test_clause_decides_how_an_insult_counts():
    grammar = toxicity.Grammar({"idiot": 3.0, "achl*": 2.0})
    at = lambda *pattern: toxicity.PATTERNS.index(pattern)
    for text, pattern in {
        "An idiot.": ("insult", False, False, False),
        "You IDIOT!": ("insult", True, False, False),
        "you are not an idiot": ("insult", True, True, False),
        "not at all in this case. idiot": ("insult", False, False, False),
        "she said you idiot": ("insult", True, False, True),
        "I kill him": ("threat", True, False, False),
        "ich töte dich nicht": ("threat", True, True, False),
        "you idiot do not see": ("insult", True, False, False),
        "an idiot, she said": ("insult", True, False, True),
        "achlich": ("insult", False, False, False),
    }.items():
        assert np.flatnonzero(grammar.patterns(text)).tolist() == [at(*pattern)], text


def test_toxicity_is_learned_from_labels(spark):
    rng = random.Random(2)
    words = [a + b for a in "bdfgklmnprst" for b in ("ano", "eri", "ola", "uti")]
    rows = []
    for i in range(600):  # made-up words; "vexo" marks the toxic texts
        text = rng.choices(words, k=12) + ["vexo"] * (i % 3 == 0)
        rng.shuffle(text)
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = toxicity.learn_grammar(labelled)
    scored = toxicity.score_texts(docs_of(spark, ["ano Vexo eri", "bano deri", *ODD_TEXTS], score="old"), grammar)
    assert [r["predicted"] for r in scored.orderBy("doc_id").collect()] == [1] + [0] * (1 + len(ODD_TEXTS))
    assert toxicity.learn_grammar(labelled.limit(0)).score("vexo") < 0.5
    for bare, targeted in [("vexo", "vexo you"), ("kill", "I will kill you")]:
        assert grammar.score(targeted) > grammar.score(bare) > grammar.score("not " + bare)
        assert grammar.score(bare) > grammar.score(f"{bare} wrote ano") > grammar.score("ano")


def test_few_toxic_texts_are_enough_to_learn_a_word(spark):
    rows = [(i, f"ano eri {'ola' if i % 4 else 'vexo'} uti", int(i % 4 == 0)) for i in range(400)]  # made-up words
    rows += [(i, "deri zuvo kano", 1) for i in range(400, 400 + toxicity.LEAST_TEXTS)]
    grammar = toxicity.learn_grammar(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert grammar.score("kuti zuvo") > 0.5 > grammar.score("kuti ola")


def test_class_model_scores(spark):
    texts = ["The cat sat", "the dog sat", None, "", "a cat ran " * 30, "the cat sat"]
    held = ["the unseen sat", *ODD_TEXTS]
    model, counts = class_lm.learn(docs_of(spark, texts).select("text"))
    words = lambda t: [*(t or "").lower().split(), None]
    seen = Counter(w for t in texts for w in words(t))
    total = sum(seen.values()) + 0.1 * (len(seen) + 1)
    for row in class_lm.score_texts(docs_of(spark, held, score="old"), model, counts, "doc_id").collect():
        tokens = words(held[row["doc_id"]])
        assert row["n_tokens"] == len(tokens)
        assert row["n_known"] == sum(seen[w] > 0 for w in tokens)
        assert row["base_score"] == pytest.approx(sum(math.log10((seen[w] + 0.1) / total) for w in tokens))
        assert row["score"] < 0
    empty, counts = class_lm.learn(docs_of(spark, texts).limit(0).select("text"))
    assert class_lm.score_texts(docs_of(spark, ["a b"]), empty, counts, "doc_id").first()["n_known"] == 0


def test_class_probabilities_add_up_to_one(spark):
    texts = ["the cat sat", "the dog sat", "a dog ran"]
    model, counts = class_lm.learn(docs_of(spark, texts).select("text"))
    assert (10**model.follow).sum(axis=1) == pytest.approx(1)
    vocabulary = sorted({w for t in texts for w in t.split()})
    scores = class_lm.score_texts(docs_of(spark, vocabulary), model, counts, "doc_id").collect()
    total = 10**model.follow
    of = {w: int(model.classes.of_unit[model.classes.units([w.encode()])[0]]) for w in vocabulary}
    emitted = Counter()
    for row in scores:
        c = of[vocabulary[row["doc_id"]]]
        emitted[c] += 10 ** row["score"] / (total[class_lm.CLASSES, c] * total[c, class_lm.CLASSES])
    assert all(0 < share < 1 for share in emitted.values())  # the rest is left for unseen words


def test_rare_words_have_classes_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(class_lm, "FREQUENT_WORDS", 14)
    monkeypatch.setattr(class_lm, "CORE_WORDS", 14)
    rng = random.Random(9)
    nouns, verbs = ([f"{kind}{i}xx" for i in range(40)] for kind in "nv")  # made-up words with one ending
    texts = [f"the {rng.choice(nouns)} will {rng.choice(verbs)} the {rng.choice(nouns)} will {rng.choice(verbs)}" for _ in range(400)]
    model, words = class_lm.learn(docs_of(spark, texts).select("text"))
    of = {bytes(r["word"]).decode(): r["class"] for r in words.collect()}
    assert set(of) == {w for t in texts for w in t.split()}
    assert not {of[w] for w in nouns} & {of[w] for w in verbs}
    right, wrong = f"the {nouns[0]} will {verbs[0]}", f"the {verbs[0]} will {nouns[0]}"
    scores = class_lm.score_texts(docs_of(spark, [right, wrong]), model, words, "doc_id").orderBy("doc_id").collect()
    assert scores[0]["base_score"] == pytest.approx(scores[1]["base_score"]) and scores[0]["score"] > scores[1]["score"] + 2


def test_pairs_of_rare_words_count(spark, monkeypatch):
    monkeypatch.setattr(class_lm, "NEIGHBOURS", 10)
    rng = random.Random(4)
    n, v, p, q, x, y = ([f"{kind}{i}" for i in range(12)] for kind in "nvpqxy")  # made-up words
    some = lambda kind: rng.choice(kind[:2] if rng.random() < 0.5 else kind[2:])
    texts = [f"the {some(n)} {some(p)} " * 3 for _ in range(300)] + [f"will {some(v)} {some(q)} " * 3 for _ in range(300)]
    # Rare words that only other rare words tell apart: the end of a text follows them all.
    texts += [f"the {rng.choice(n[2:])} {w}" for w in x * 5] + [f"will {rng.choice(v[2:])} {w}" for w in y * 5]
    model, words = class_lm.learn(docs_of(spark, texts).select("text").repartition(5))
    of = {bytes(r["word"]).decode(): r["class"] for r in words.collect()} | {" ": class_lm.CLASSES}
    assert not {of[w] for w in x} & {of[w] for w in y}
    pairs = np.zeros((class_lm.WIDTH, class_lm.WIDTH))
    for text in texts:
        units = [" ", *text.split(), " "]
        for a, b in zip(units, units[1:]):
            pairs[of[a], of[b]] += 1
    pairs += class_lm.ADDED_CLASS
    assert 10**model.follow == pytest.approx(pairs / pairs.sum(axis=1, keepdims=True))


def test_exchange_finds_alternating_classes():
    kind = np.array([0, 1, 0, 0, 1, 1, 1, 1])  # two kinds of words that take turns
    of = class_lm.exchange(5.0 * (kind[:, None] != kind), classes=2)
    assert len(set(of[kind == 0])) == len(set(of[kind == 1])) == 1 and of[0] != of[1]


@pytest.mark.parametrize("at_once", [4_000_000, 1])
def test_neighbours_of_words(spark, at_once):
    rng = random.Random(6)
    texts = [" ".join(rng.choices("abcdefgh", k=rng.randrange(30))) for _ in range(50)] + [None, ""]
    common = [b"c", b"a", b"nowhere"]
    near = class_lm.count_neighbours(docs_of(spark, texts).select("text").repartition(6), common, at_once)
    got, occurrences = Counter(), {}
    names = [" ", "c", "a", "nowhere"]
    for batch in near.toArrow().to_batches():
        for row, cell, times in zip(*class_lm._neighbours(batch)):
            word = batch.column("word")[int(row)].as_py().decode()
            pair = (names[cell // 2], word) if cell % 2 else (word, names[cell // 2])
            got[("before" if cell % 2 else "after"), pair] += int(times)
        occurrences |= {w.decode(): n for w, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist())}
    want = Counter()
    for text in texts:
        words = [" ", *(text or "").split(), " "]
        for pair in zip(words, words[1:]):
            want["after", pair] += pair[1] in names
            want["before", pair] += pair[0] in names
    assert got == +want
    assert {w: n for w, n in occurrences.items() if w != " "} == Counter(" ".join(t or "" for t in texts).split())
