"""Toxicity scores from a weighted finite-state grammar of hostile clauses.

Small transducers each follow one thing through a clause: whether somebody is
addressed or spoken of, whether a negation reaches, and whether the words are
reported.  Their composition reads the clause from its begin and from its end;
for an insult or threat both readings together give a pattern (say, a targeted but
negated insult).  So the same word counts differently by the whole clause around
it.  Labelled texts teach the hostile words, how much insults and threats count,
and how much a target, negation or report changes that.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.llm.common import short_batches, utf8
from linkflow.sources.tables import read_table

# Labelled texts to learn from (about this many, picked by the hash of the id).
TRAIN_ROWS = 20_000
# Parts of them; the clauses of each are read with the hostile words of the others.
FOLDS = 5
# A word or stem is hostile if texts with it are toxic this much more often, and at least so many are.
LEAST_LOG_ODDS = 2.5
LEAST_TEXTS = 5
STEM_CHARS = range(4, 9)

# Words that the grammar knows before any training, in the languages of the corpus.
LEXICON = {
    "threat": "kill hurt destroy attack burn beat shoot stab töte töten umbringen verletzen tuer frapper détruire mato matar golpear",
    "target": "you your yourself he she they them him her du dich dir ihr sie tu toi vous ils elle usted tú ellos",
    "negation": "not no never nobody cannot kein keine aucun nunca ningún",
    "late negation": "nicht nie pas jamais",
    "report": "said says say wrote writes called calls quoted claims sagte schrieb nannte dit écrit appelle dijo escribió llamó",
}

_CLAUSE = re.compile(r"[.!?;:\n|]+")
_WORD = re.compile(r"[^\W\d_]+")

# The transducers: state -> symbol -> next state.  Any other symbol moves a state by "word", if at all.
_SEEN = lambda symbol: {0: {symbol: 1}, 1: {}}
_NEGATED = {"negation": 3, "late negation": 3}
FROM_BEGIN = {
    "target": _SEEN("target"),
    "negation": {0: _NEGATED, **{n: {**_NEGATED, "word": n - 1} for n in (3, 2, 1)}},
    "report": _SEEN("report"),
}
# Some negations follow what they negate, at most with its object between them.
FROM_END = {**FROM_BEGIN, "negation": {0: {"late negation": 1}, 1: {"late negation": 1, "target": 1, "word": 0}}}
KINDS = ("insult", "threat")
PATTERNS = [(kind, *flags) for kind in KINDS for flags in product((False, True), repeat=3)]
# Weight of a threatening word; learned insults have about this weight too.
THREAT_WEIGHT = 3.0


def compose(machines: dict[str, dict[int, dict[str, int]]]) -> dict[tuple[int, ...], dict[str, tuple[int, ...]]]:
    """The product of the transducers: state -> symbol -> next state."""
    symbols = ("word", "insult", *LEXICON)
    step = lambda machine, state, symbol: machine[state].get(symbol, machine[state].get("word", state))
    return {
        states: {s: tuple(step(m, at, s) for m, at in zip(machines.values(), states)) for s in symbols}
        for states in product(*machines.values())
    }


@dataclass
class Meaning:
    """What patterns count for: the start values hold as far as labelled texts don't say otherwise.

    A text's log odds are ``bias`` plus, for insults and for threats, a strength times
    the logarithm of the summed word weights.  Each word's weight is first multiplied
    by e to the power of the values for a target, negation and report in its clause.
    """

    # bias, strength of insults and of threats, target, negation, report
    values: np.ndarray = field(default_factory=lambda: np.array(START))

    def log_odds(self, sums: np.ndarray) -> np.ndarray:
        """Of texts (rows) with these summed word weights for each pattern (columns)."""
        flags = np.array([pattern[1:] for pattern in PATTERNS], float)
        weighted = sums * np.exp(flags @ self.values[3:])
        by_kind = np.log1p(weighted.reshape(len(sums), len(KINDS), -1).sum(axis=2))
        return self.values[0] + by_kind @ self.values[1:3]


START = (-4.0, 2.5, 4.0, 0.4, -1.6, -0.9)
# A target never weakens hostile words; negations and reports never strengthen them.
LOWEST = np.array([-np.inf, 0.5, 0.5, 0.2, -4.0, -4.0])
HIGHEST = np.array([np.inf, 50.0, 50.0, 2.0, -0.4, -0.4])


@dataclass
class Grammar:
    """The composed transducers with the learned hostile words and what patterns count for."""

    insults: dict[str, float]
    meaning: Meaning = field(default_factory=Meaning)

    def __post_init__(self) -> None:
        self.from_begin, self.from_end = compose(FROM_BEGIN), compose(FROM_END)
        self.symbols = {word: kind for kind, words in LEXICON.items() for word in words.split()}
        self.known: dict[str, tuple[str, float]] = {}

    def read(self, word: str) -> tuple[str, float]:
        """The symbol and weight of a word; a learned whole word or stem makes it an insult."""
        if (found := self.known.get(word)) is None:
            stems = (word, *(word[:n] + "*" for n in STEM_CHARS if n <= len(word)))
            weight = max((self.insults.get(stem, 0.0) for stem in stems), default=0.0)
            found = ("insult", weight) if weight else (self.symbols.get(word, "word"), THREAT_WEIGHT)
            if len(self.known) > 500_000:
                self.known.clear()
            self.known[word] = found
        return found

    def patterns(self, text: str) -> np.ndarray:
        """Sum of the hostile words' weights for each pattern over all clauses."""
        sums, read = np.zeros(len(PATTERNS)), self.read
        text = text.lower()
        hostile = {w for w in set(_WORD.findall(text)) if read(w)[0] in KINDS}
        for clause in _CLAUSE.split(text) if hostile else ():
            words = _WORD.findall(clause)
            if hostile.isdisjoint(words):
                continue
            symbols = [read(word)[0] for word in words]
            before = self._states(self.from_begin, symbols)
            after = self._states(self.from_end, symbols[::-1])[::-1]
            for word, symbol, *states in zip(words, symbols, before, after):
                if symbol in KINDS:
                    sums[PATTERNS.index((symbol, *(a > 0 or b > 0 for a, b in zip(*states))))] += read(word)[1]
        return sums

    @staticmethod
    def _states(machine: dict[tuple[int, ...], dict[str, tuple[int, ...]]], symbols: list[str]) -> list[tuple[int, ...]]:
        """The state before each symbol."""
        return list(accumulate(symbols[:-1], lambda state, symbol: machine[state][symbol], initial=(0, 0, 0)))

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-self.meaning.log_odds(self.patterns(text)[None])[0])))


def _stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts of each fold each word and stem stands."""
    counts: defaultdict[tuple[int, int], Counter[str]] = defaultdict(Counter)
    for batch in batches:
        for text, toxic, fold in zip(utf8(batch.column(0)), *(c.to_pylist() for c in batch.columns[1:])):
            words = set(_WORD.findall(text.decode().lower()))
            counts[toxic, fold].update(words | {w[:n] + "*" for w in words for n in STEM_CHARS if n <= len(w)})
    for (toxic, fold), own in counts.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array(own.keys(), pa.string()), *(pa.array([x] * len(own)) for x in (toxic, fold)), pa.array(own.values(), pa.int64())],
            names=["stem", "toxic", "fold", "n"],
        )


def _hostile_words(sample: DataFrame) -> list[dict[str, float]]:
    """Hostile words and stems with their log odds: by the texts outside each fold, and last by all texts."""
    texts = {(r["toxic"], r["fold"]): r["count"] for r in sample.groupBy("toxic", "fold").count().collect()}
    stems = sample.mapInArrow(_stems, "stem string, toxic long, fold long, n long")

    def odds(left_out: int) -> Column:
        bad, good = (F.sum(F.when((F.col("toxic") == t) & (F.col("fold") != left_out), F.col("n")).otherwise(0)) for t in (1, 0))
        n_bad, n_good = (sum(n for (toxic, fold), n in texts.items() if toxic == t and fold != left_out) for t in (1, 0))
        found = F.log((bad + 0.5) / (n_bad + 1)) - F.log((good + 0.5) / (n_good + 1))
        return F.when((bad >= LEAST_TEXTS) & (found >= LEAST_LOG_ODDS), found).alias(f"without_{left_out}")

    columns = [odds(i) for i in range(FOLDS + 1)]
    found = stems.groupBy("stem").agg(*columns).dropna("all", subset=[f"without_{i}" for i in range(FOLDS + 1)]).collect()
    return [{r["stem"]: r[i + 1] for r in found if r[i + 1] is not None} for i in range(FOLDS + 1)]


def fit_meaning(sums: np.ndarray, toxic: np.ndarray, penalty: float = 2.0, steps: int = 60) -> Meaning:
    """The most likely values within their bounds, held to the start values by a penalty on squared differences."""
    start, held = np.array(START), np.array([1e-6, *[penalty] * (len(START) - 1)])

    def loss(values: np.ndarray) -> float:
        odds = Meaning(values).log_odds(sums)
        return float((np.logaddexp(0, odds) - toxic * odds).sum() + held @ (values - start) ** 2 / 2)

    values, nudge = start, 1e-5
    for _ in range(steps):
        odds = Meaning(values).log_odds(sums)
        chance = 1 / (1 + np.exp(-odds))
        slopes = np.stack([(Meaning(values + step).log_odds(sums) - odds) / nudge for step in nudge * np.eye(len(values))], 1)
        gradient = slopes.T @ (chance - toxic) + held * (values - start)
        free = ~(((values <= LOWEST) & (gradient > 0)) | ((values >= HIGHEST) & (gradient < 0)))
        curve = (slopes.T * (chance * (1 - chance))) @ slopes + np.diag(held + 1e-6)
        move = np.zeros(len(values))
        move[free] = np.linalg.solve(curve[np.ix_(free, free)], -gradient[free])
        now = loss(values)
        tries = (np.clip(values + move / 2**halvings, LOWEST, HIGHEST) for halvings in range(20))
        better = next((t for t in tries if loss(t) < now - 1e-9), None)
        if better is None:
            break
        values = better
    return Meaning(values)


def learn_grammar(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> Grammar:
    """Learn from rows with a text and a label of 0 or 1.

    All texts of a bounded sample teach the hostile words.  What the clause patterns
    count for is learned from the same texts, each read with the hostile words that
    the other folds teach.  Without both labels only threats are hostile.
    """
    short_batches(labelled.sparkSession)
    rows = labelled.select(
        F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic"), F.xxhash64(F.col(doc_id)).alias("draw")
    ).where("text is not null and toxic in (0, 1)")
    n = rows.count()
    sample = rows.where(F.pmod("draw", F.lit(1_000_003)) < min(1.0, TRAIN_ROWS / max(n, 1)) * 1_000_003)
    sample = sample.select("text", "toxic", F.pmod(F.shiftright("draw", 20), F.lit(FOLDS)).cast("int").alias("fold"))

    if sample.select("toxic").distinct().count() < 2:
        return Grammar({})
    *others, hostile = _hostile_words(sample)
    shared = labelled.sparkSession.sparkContext.broadcast([Grammar(words) for words in others])

    def patterns(texts: pa.Array, folds: pa.Array) -> pa.Array:
        found = [shared.value[fold].patterns(t).tolist() for t, fold in zip(texts.to_pylist(), folds.to_pylist())]
        return pa.array(found, pa.list_(pa.float64()))

    found = sample.select(F.arrow_udf(patterns, "array<double>")("text", "fold").alias("x"), "toxic").collect()
    x, y = np.array([r["x"] for r in found]), np.array([r["toxic"] for r in found], float)
    return Grammar(hostile, fit_meaning(x, y))


def score_texts(df: DataFrame, grammar: Grammar, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5 on); null texts count as empty."""
    shared = df.sparkSession.sparkContext.broadcast(grammar)

    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t or "") for t in texts.to_pylist()], pa.float64())

    scored = df.withColumn("score", F.arrow_udf(scores, "double")(F.col(text).cast("string")))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(doc_id: str | Column = "doc_id", parts: int = 5) -> Column:
    """True for the fixed share of documents that training must not see."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(parts)) == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out())
    grammar = learn_grammar(docs.join(labels, "doc_id"))
    return score_texts(docs, grammar).select("doc_id", held_out().alias("held_out"), "score", "predicted")
