"""Allowing and blocking pages by rules on host and path.

Rules stand in a trie over the labels of their host, last label first, and below each
host over the segments of their path.  One walk down the trie finds every rule that fits
an address; the longest decides.  The trie goes to every task; rules too many for that are
joined to the addresses by host and path instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navlytics.operators.joins import join_dimension

# Most rules in a trie that goes to every task.
TRIE_RULES = 1_000_000

_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


class Rule(NamedTuple):
    """``host`` fits itself and its subdomains; ``path`` is how a fitting path starts."""

    verdict: str
    host: str
    path: str


def _node() -> dict:
    """``below``: nodes by next host label or whole path segment.  ``ends``: rules that end
    within the next segment, as (how it starts, verdict, host, path).  ``paths``: on host
    nodes that have rules, the root of their path trie."""
    return {"below": {}, "ends": [], "paths": None}


def build_trie(rules: Iterable[Rule]) -> dict:
    root = _node()
    for rule in rules:
        node = root
        for label in reversed(rule.host.translate(_LOWER).split(".")):
            node = node["below"].setdefault(label, _node())
        node["paths"] = node = node["paths"] or _node()
        *segments, rest = rule.path.split("/")
        for segment in segments:
            node = node["below"].setdefault(segment, _node())
        node["ends"].append((rest, *rule))
    return root


def split_url(url: str | None) -> tuple[str, str]:
    """Host in lower case and path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    for mark in "#?":
        rest = rest.partition(mark)[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


def longest_rule(root: dict, host: str, path: str) -> tuple[str, str, str] | None:
    """The fitting rule with the longest text; between equals, block wins."""
    best: tuple[int, bool] = (-1, False)
    winner = None
    segments = path.split("/")
    node = root
    for label in reversed(host.split(".")):
        node = node["below"].get(label)
        if node is None:
            break
        at = node["paths"]
        for segment in segments:
            if at is None:
                break
            for start, *rule in at["ends"]:
                rank = (len(rule[1]) + len(rule[2]), rule[0] == "block")
                if rank > best and segment.startswith(start):
                    best, winner = rank, tuple(rule)
            at = at["below"].get(segment)
    return winner


def _joined_verdicts(addresses: DataFrame, rules: list[Rule]) -> DataFrame:
    """``host, path, rule, verdict`` of every different address that a rule fits.

    An address meets the rules for each end of its host at a dot and each start of its path,
    of the lengths that rules have.
    """
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    lengths = F.array(*(F.lit(n) for n in sorted({len(r.path) for r in rules})))
    starts = F.transform(F.filter(lengths, lambda n: n <= F.char_length("path")),
                         lambda n: F.substring(F.col("path"), F.lit(1), n))
    places = (addresses.select("host", "path").distinct().withColumn("_end", F.explode(ends))
              .withColumn("_start", F.explode(starts)))
    # Between equals, block wins.
    known = (addresses.sparkSession.createDataFrame(
                [(r.host.translate(_LOWER), r.path, r.verdict == "block", r.host + r.path, r.verdict) for r in rules],
                "_end string, _start string, block boolean, rule string, verdict string")
             .groupBy("_end", "_start").agg(F.max(F.struct("block", "rule", "verdict")).alias("_rule")))
    rank = F.struct(F.char_length("_rule.rule"), F.col("_rule.block"), F.char_length("_start"), F.col("_rule"))
    return (join_dimension(places, known, ["_end", "_start"]).groupBy("host", "path").agg(F.max(rank).alias("_best"))
            .select("host", "path", "_best._rule.rule", "_best._rule.verdict"))


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", default: str = "allow",
               trie_rules: int = TRIE_RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is the deciding rule's host and path, or null if none fits; the verdict is
    then ``default``.  A null address, or one without ``://``, has an empty host and path
    and fits no rule.  Input columns of the four names are replaced.  More than ``trie_rules``
    rules are joined instead of sent to every task, with the same result.
    """
    if len(rules) > trie_rules:
        split = judge_urls(pages, [], url, default).drop("rule", "verdict")
        return join_dimension(split, _joined_verdicts(split, rules), ["host", "path"], "left").select(
            *(f"`{c}`" for c in split.columns), "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
    added = ["host", "path", "rule", "verdict"]
    pages = pages.drop(*(c for c in added if c != url))
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))
    kind = pa.struct([(c, pa.string()) for c in added])

    def judge(urls: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in urls:
            rows = []
            for value in batch.to_pylist():
                host, path = split_url(value)
                rule = longest_rule(trie.value, host, path)
                rows.append((host, path, rule and rule[1] + rule[2], rule[0] if rule else default))
            columns = zip(*rows) if rows else [[]] * len(added)
            yield pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in columns], fields=list(kind))

    judged = F.arrow_udf(judge, ", ".join(f"{c} string" for c in added))
    kept = [f"`{c}`" for c in pages.columns if c not in added]
    return (pages.withColumn("__judged", judged(F.col(url)))
            .select(*kept, *(F.col(f"__judged.{c}").alias(c) for c in added)))
