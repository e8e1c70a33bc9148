"""Allow and block rules for URLs, in a trie over reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rules are sent to every task; a longer list belongs in a joined table and is refused.
MOST_RULES = 1_000_000

#: Verdict for URLs that no rule fits.
DEFAULT = "allow"

#: Keys of a trie node that no host label or path segment can equal.
PATHS, ENDS = 0, 1


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str = "/"


class RuleTrie:
    """Finds the longest rule that fits a URL: the most host labels first, then the longest path.

    A rule fits its host and all subdomains when the URL's path starts with
    the rule's path.  Of two equal rules with different verdicts, block holds.
    """

    def __init__(self, rules: Iterable[Rule]):
        self.root: dict = {}
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.lower().split(".")):
                node = node.setdefault(label, {})
            *whole, rest = rule.path.split("/")
            node = node.setdefault(PATHS, {})
            for segment in whole:
                node = node.setdefault(segment, {})
            ends = node.setdefault(ENDS, {})  # by what a path must hold after its last whole segment
            if rest not in ends or rule.verdict == "block":
                ends[rest] = rule

    def match(self, host: str, path: str) -> Rule | None:
        node, best = self.root, None
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            if PATHS in node:
                best = self._longest(node[PATHS], path) or best
        return best

    @staticmethod
    def _longest(node: dict, path: str) -> Rule | None:
        best = None
        for segment in path.split("/"):
            fitting = [rest for rest in node.get(ENDS, ()) if segment.startswith(rest)]
            if fitting:
                best = node[ENDS][max(fitting, key=len)]
            node = node.get(segment)
            if node is None:
                break
        return best


def with_url_parts(pages: DataFrame) -> DataFrame:
    """Add host (A-Z lower-cased) and path; both are empty without ``://`` and for null URLs."""
    after = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumns({"host": host, "path": F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)})


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = DEFAULT) -> DataFrame:
    """Add host, path, rule and verdict to every row of ``pages``, by the longest rule that fits its url.

    ``rule`` is the rule's host and path, null where none fits; the verdict is
    then ``default``.  Columns of these names are replaced, other columns and
    repeated rows stay.
    """
    if len(rules) > MOST_RULES:
        raise ValueError(f"{len(rules)} rules are too many to send to every task; the bound is {MOST_RULES}")
    trie = RuleTrie(rules)

    @F.arrow_udf("struct<rule: string, verdict: string>")
    def judged(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = [trie.match(h, p) for h, p in zip(hosts.to_pylist(), paths.to_pylist(), strict=True)]
        rule = pa.array([r and r.host + r.path for r in found], pa.string())
        return pa.StructArray.from_arrays([rule, pa.array([r.verdict if r else default for r in found], pa.string())], ["rule", "verdict"])

    judged_pages = with_url_parts(pages).withColumn("_judged", judged("host", "path"))
    return judged_pages.withColumns({c: F.col("_judged")[c] for c in ("rule", "verdict")}).drop("_judged")
