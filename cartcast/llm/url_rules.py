"""Filter URLs by glob rules, all of them tried at once by a bit-parallel automaton.

Every rule becomes a pattern over the canonical URL (a dot, the host, the path). The
patterns are packed one after another into 64-bit words, one bit for each state. Reading
one byte shifts all states at once and masks those whose byte does not fit (Shift-And);
wildcards are states that stay. All URLs of a batch advance together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.batches import joined_bytes

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """allow or block a host with its subdomains where the path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


class GlobAutomaton:
    """Patterns over bytes: `*` is any run without `/`, `**` any run, `?` one byte; they match whole strings."""

    def __init__(self, patterns: Sequence[str]):
        states: list[tuple[str, set[int] | None]] = []  # what enters a state, and the bytes on which it stays
        self._first, self._last = [], []
        for pattern in patterns:
            self._first.append(len(states))
            states.append(("start", None))
            parts = pattern.encode().replace(b"**", b"\xff")  # 0xFF is in no UTF-8 text
            for byte in parts:
                if byte in b"*\xff":
                    states[-1] = (states[-1][0], set(range(256)) - (set(b"/") if byte == ord("*") else set()))
                else:
                    states.append((chr(byte) if byte != ord("?") else "any", None))
            self._last.append(len(states) - 1)
        self.words = len(states) // 64 + 1
        self._enter = np.zeros((256, self.words), dtype=np.uint64)
        self._stay = np.zeros((256, self.words), dtype=np.uint64)
        for state, (entered_by, stays_on) in enumerate(states):
            word, bit = state // 64, np.uint64(1 << state % 64)
            if entered_by == "any":
                self._enter[:, word] |= bit
            elif entered_by != "start":
                self._enter[ord(entered_by), word] |= bit
            for byte in stays_on or ():
                self._stay[byte, word] |= bit
        self._begin = np.zeros(self.words, dtype=np.uint64)
        for state in self._first:
            self._begin[state // 64] |= np.uint64(1 << state % 64)

    def matches(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For each string (a range of the bytes in `data`), which patterns match it: a row of booleans."""
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        state = np.tile(self._begin, (len(order), 1))
        active = len(order)
        for at in range(int(lengths[0]) if len(order) else 0):
            while lengths[active - 1] <= at:
                active = int(np.searchsorted(-lengths, -at, side="left"))
            byte, now = data[starts[:active] + at], state[:active]
            shifted = now << np.uint64(1)
            shifted[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:active] = (shifted & self._enter[byte]) | (now & self._stay[byte])
        found = np.empty((len(order), len(self._last)), dtype=bool)
        for column, last in enumerate(self._last):
            found[order, column] = (state[:, last // 64] >> np.uint64(last % 64)) & np.uint64(1)
        return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty where it is null or has no `://`."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    before_query = F.substring_index(F.substring_index(rest, "#", 1), "?", 1)
    slash = F.instr(before_query, "/")
    host = F.when(slash > 0, F.substr(before_query, F.lit(1), slash - 1)).otherwise(before_query)
    path = F.when(slash > 0, F.substr(before_query, slash)).otherwise(F.lit(""))
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """Verdict of the longest rule that fits each URL: id_col, host, path, rule, verdict.

    `rule` is null and the verdict `default` where no rule fits, as for null or malformed
    URLs; of equally long rules the first given wins. Rows are kept as they are, repeated
    ones too; other columns are not carried. Hosts and paths of rules are taken literally
    but for the wildcards `*`, `**` and `?`.
    """
    ranked = sorted(rules, key=lambda rule: -len(rule.text))
    patterns = [f"*.{rule.host}{rule.path}**" for rule in ranked]
    texts, verdicts = pa.array([*(r.text for r in ranked), None], pa.string()), pa.array([*(r.verdict for r in ranked), default], pa.string())
    kind = pages.schema[id_col].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = GlobAutomaton(patterns)
        for batch in batches:
            data, limits = joined_bytes(batch.column(3))
            fits = automaton.matches(data, limits[:-1], np.diff(limits))
            first = pa.array(np.where(fits.any(axis=1), fits.argmax(axis=1) if ranked else 0, len(ranked)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], texts.take(first), verdicts.take(first)], names=["id", "host", "path", "rule", "verdict"])

    host, path = host_and_path(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    canonical = parts.withColumn("canonical", F.concat(F.lit("."), "host", "path"))
    return canonical.mapInArrow(judge, f"id {kind}, host string, path string, rule string, verdict string").withColumnRenamed("id", id_col)
