"""URL filtering by allow and block rules held in a trie of reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

# The trie travels to every task, so its rules may hold this much text at most.
MAX_RULE_CHARS = 64_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``verdict`` (allow or block) for ``host`` and its subdomains, under paths starting with ``path``."""

    verdict: str
    host: str
    path: str


CRAWL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


class _PathNode:
    """One level of path segments. ``tails`` holds rules that end inside the next segment."""

    __slots__ = ("segments", "tails")

    def __init__(self):
        self.segments: dict[str, _PathNode] = {}
        self.tails: dict[str, Rule] = {}


class _HostNode:
    __slots__ = ("labels", "paths")

    def __init__(self):
        self.labels: dict[str, _HostNode] = {}
        self.paths: _PathNode | None = None


def _segments(path: str) -> list[str]:
    """Path pieces, each with its closing slash; the last piece is what follows the last slash."""
    parts = path.split("/")
    return [part + "/" for part in parts[:-1]] + [parts[-1]]


class RuleTrie:
    """Finds the longest rule that fits a host and path: most host labels first, then the longest path.

    Of an allow and a block rule for the same host and path, the block rule holds.
    """

    def __init__(self, rules: Iterable[Rule]):
        self._root = _HostNode()
        for rule in rules:
            node = self._root
            for label in reversed(rule.host.split(".")) if rule.host else ():
                node = node.labels.setdefault(label, _HostNode())
            node.paths = level = node.paths or _PathNode()
            *whole, tail = _segments(rule.path)
            for segment in whole:
                level = level.segments.setdefault(segment, _PathNode())
            if tail not in level.tails or rule.verdict == "block":
                level.tails[tail] = rule

    def match(self, host: str, path: str) -> Rule | None:
        best, node, segments = None, self._root, _segments(path)
        for label in (None, *reversed(host.split("."))):
            if label is not None:
                node = node.labels.get(label)
                if node is None:
                    break
            if node.paths:
                best = self._longest(node.paths, segments) or best
        return best

    @staticmethod
    def _longest(level: _PathNode, segments: list[str]) -> Rule | None:
        best = None
        for segment in segments:
            fits = [tail for tail in level.tails if segment.startswith(tail)]
            if fits:
                best = level.tails[max(fits, key=len)]
            level = level.segments.get(segment)
            if level is None:
                break
        return best


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or a text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, group), F.lit("")) for group in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def judge_urls(pages: DataFrame, rules: Iterable[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``, replacing columns of these names.

    A URL that no rule fits (also a null, empty or malformed one) has a null
    ``rule`` and the ``default`` verdict: the filter blocks only what a rule names.
    Every row stays, repeated ones too.
    """
    rules = [Rule(*rule) for rule in rules]
    if sum(len(rule.host) + len(rule.path) for rule in rules) > MAX_RULE_CHARS:
        raise ValueError(f"rules hold more than {MAX_RULE_CHARS} characters, too many to send to every task")
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [trie.value.match(host, path) for host, path in zip(hosts, paths)]
        return pd.DataFrame({"rule": [rule and rule.host + rule.path for rule in found],
                             "verdict": [rule.verdict if rule else default for rule in found]}, dtype=object)

    host, path = url_parts(F.col(url))
    judged = pages.withColumns({"host": host, "path": path}).withColumn("rule", judge("host", "path"))
    return judged.withColumns({"verdict": F.col("rule.verdict"), "rule": F.col("rule.rule")})


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawl rules' verdict on the URL of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, CRAWL_RULES).select("page_id", "host", "path", "rule", "verdict")
