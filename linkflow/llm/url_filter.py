"""Allow and block lists for URLs, probed in a memory-mapped sorted digest array.

A rule is a host and a path prefix written together (``example.com/en/``).  It
fits its host, all subdomains, and paths that start with its path; the longest
fitting rule decides.  The rules lie in one file: their 64-bit xxhash keys in
order, then the full strings.  Executors fetch the file once and map it; every
URL is probed by binary search over the keys for each of its possible rules, and
a found key counts only if the stored string is equal.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.session import job_dir
from linkflow.sources.tables import hadoop_fs, read_table

# (host, path prefix, verdict) of the rules applied to crawled pages.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
DEFAULT_VERDICT = "allow"


class RuleIndex:
    """The sorted digest array over a buffer that ``pack`` made."""

    def __init__(self, data: np.ndarray):
        n, lengths = (int(x) for x in data[:16].view("<i8"))
        at = np.cumsum([16, 8 * n, 8 * (n + 1), 8 * lengths, n])
        self.keys = data[at[0] : at[1]].view("<u8")
        self.offsets = data[at[1] : at[2]].view("<i8")
        self.path_lengths = sorted(data[at[2] : at[3]].view("<i8").tolist(), reverse=True)
        self.blocks = data[at[3] : at[4]]
        self.strings = data[at[4] :]
        self.longest = int(np.diff(self.offsets).max(initial=0))

    @staticmethod
    def pack(rules: Iterable[tuple[str, str, str]]) -> bytes:
        entries = {(host + path).encode(): verdict for host, path, verdict in rules}
        lengths = sorted({len(path) for _, path, _ in rules})
        order = sorted((xxhash.xxh64_intdigest(rule), rule, verdict == "block") for rule, verdict in entries.items())
        offsets = np.cumsum([0, *(len(rule) for _, rule, _ in order)])
        return b"".join(
            [
                np.array([len(order), len(lengths)], "<i8").tobytes(),
                np.array([key for key, _, _ in order], "<u8").tobytes(),
                offsets.astype("<i8").tobytes(),
                np.array(lengths, "<i8").tobytes(),
                bytes(block for _, _, block in order),
                b"".join(rule for _, rule, _ in order),
            ]
        )

    def _candidates(self, host: str, path: str) -> Iterable[bytes]:
        """Every rule string that would fit the URL, for the path lengths that rules have."""
        if len(host) > self.longest:  # only whole labels at the end that a rule is long enough for
            host = host[-self.longest - 1 :].partition(".")[2]
        while host:
            for length in self.path_lengths:
                if length <= len(path):
                    yield (host + path[:length]).encode("utf-8", "replace")
            host = host.partition(".")[2]

    def decide(self, hosts: list[str], paths: list[str]) -> tuple[list[str | None], list[str | None]]:
        """The deciding rule and its verdict for each URL; None where no rule fits."""
        rules: list[str | None] = [None] * len(hosts)
        verdicts: list[str | None] = [None] * len(hosts)
        probes = [(row, rule) for row, url in enumerate(zip(hosts, paths)) for rule in self._candidates(*url)]
        keys = np.array([xxhash.xxh64_intdigest(rule) for _, rule in probes], "<u8")
        first, last = (np.searchsorted(self.keys, keys, side) for side in ("left", "right"))
        longest = [-1] * len(hosts)
        for k in np.flatnonzero(last > first):
            row, rule = probes[k]
            for i in range(first[k], last[k]):
                stored = self.strings[self.offsets[i] : self.offsets[i + 1]].tobytes()
                if stored == rule and len(rule) > longest[row]:
                    longest[row], rules[row] = len(rule), rule.decode()
                    verdicts[row] = "block" if self.blocks[i] else "allow"
        return rules, verdicts


def publish_rules(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> str:
    """Write the rule file to the shared folder and have every executor fetch it; returns its name."""
    name = f"url-rules-{uuid.uuid4().hex}"
    path = f"{job_dir(spark, 'url-rules')}/{name}"
    fs, hpath = hadoop_fs(spark, path)
    out = fs.create(hpath)
    out.write(bytearray(RuleIndex.pack(list(rules))))
    out.close()
    spark.sparkContext.addFile(path)
    return name


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(
    df: DataFrame,
    rules: Iterable[tuple[str, str, str]],
    url: str = "url",
    default: str = DEFAULT_VERDICT,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rule`` is the longest fitting rule as one string, null if none fits; then
    ``verdict`` is ``default``.  A null URL or one without ``://`` has empty host
    and path, and no rule.  Columns of these four names are replaced.
    """
    name = publish_rules(df.sparkSession, rules)

    @F.arrow_udf("rule string, verdict string")
    def decide(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        index = RuleIndex(np.memmap(SparkFiles.get(name), mode="r"))
        found = index.decide(hosts.to_pylist(), paths.to_pylist())
        return pa.StructArray.from_arrays([pa.array(x, pa.string()) for x in found], ["rule", "verdict"])

    parts = df.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    decided = parts.withColumn("verdict", decide("host", "path"))
    return decided.withColumns(
        {"rule": F.col("verdict.rule"), "verdict": F.coalesce("verdict.verdict", F.lit(default))}
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every crawled page's address."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict")
