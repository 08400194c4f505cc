"""URL allowlists and blocklists, matched by a single bit-parallel automaton.

The globs of all rules are packed side by side into a vector of 64-bit words, one bit per position. The Shift-And
algorithm (Baeza-Yates and Gonnet, 1992) then advances every glob at once, with a few word operations per character.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.tasks import lengths_to_offsets, values_of
from tablewarden.workspace import ship_library

VERDICTS = ("allow", "block")

# Size limit for the automaton's transition tables, which are broadcast. Fits about 400,000 site rules.
MAX_AUTOMATON_BYTES = 256 << 20

_STATE_WORDS_PER_BATCH = 1 << 17
_GLOB_TOKEN = re.compile(r"\\.|\*+|.", re.DOTALL)
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs whose concatenated host and path fully match one of the `globs`.

    `?` matches one character and `*` any number of characters, excluding slashes. `**` also matches slashes. A
    backslash escapes the next character.
    """

    name: str
    verdict: str
    globs: tuple[str, ...]

    @classmethod
    def for_site(cls, verdict: str, host: str, path: str = "/") -> UrlRule:
        """Build a rule, named `host + path`, that matches the prefix `path` on `host` and its subdomains."""
        if not path.startswith("/"):
            raise ValueError(f"a path starts with a slash, unlike {path!r}")
        name = (
            host.translate(
                str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
            )
            + path
        )
        escaped = re.sub(r"[\\*?]", r"\\\g<0>", name)
        return cls(name, verdict, (f"{escaped}**", f"*.{escaped}**"))


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host (from the first `://` to a `/`, `?` or `#`, ASCII lower-cased) and path (up to a `?` or `#`).

    Both are empty if the URL is null or has no `://`.
    """
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow"
) -> DataFrame:
    """Match each row's `url` against `rules`, adding or replacing the columns `host`, `path`, `rule` and `verdict`.

    The matching rule with the longest name takes precedence, with ties broken by rule order. If none matches (e.g. a
    null or malformed URL with site rules), `rule` is null and the verdict is `default`. No shuffle is needed. Long URLs
    are not truncated, duplicate rows are preserved, and empty input returns no rows.
    """
    if unknown := {default, *(rule.verdict for rule in rules)} - set(VERDICTS):
        raise ValueError(f"a verdict is one of {VERDICTS}, not {sorted(unknown)}")
    glob_rules = [
        (glob, rule)
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
        for glob in rule.globs
    ]
    outcomes = pa.array(
        [*((rule.name, rule.verdict) for _, rule in glob_rules), (None, default)],
        pa.struct({"rule": pa.string(), "verdict": pa.string()}),
    )
    ship_library(pages.sparkSession)
    rules_bc = pages.sparkSession.sparkContext.broadcast(
        (GlobAutomaton([glob for glob, _ in glob_rules]), outcomes)
    )

    @F.arrow_udf("rule string, verdict string")
    def match_rule(canonical_urls: pa.Array) -> pa.Array:
        automaton, outcome_by_glob = rules_bc.value
        return outcome_by_glob.take(automaton.first_match(values_of(canonical_urls)))

    host, path = extract_host_and_path(F.col("url"))
    matched = pages.withColumns({"host": host, "path": path}).withColumn(
        "rule", match_rule(F.concat("host", "path"))
    )
    return matched.withColumns(
        {"rule": F.col("rule")["rule"], "verdict": F.col("rule")["verdict"]}
    )


class GlobAutomaton:
    """A Shift-And glob matcher. Each glob has a start bit plus one bit per consumed character; `*` is a self-loop."""

    def __init__(self, globs: Sequence[str]) -> None:
        tokenized = [_GLOB_TOKEN.findall(glob) for glob in globs]
        # Characters that appear in no glob share the last row of the transition tables.
        self._alphabet = np.array(
            sorted({ord("/"), *(ord(char) for glob in globs for char in glob)}),
            np.uint32,
        )
        row_by_char = {
            chr(code): row for row, code in enumerate(self._alphabet.tolist())
        }
        non_slash_rows = np.arange(len(row_by_char) + 1) != row_by_char["/"]
        shape = (
            len(row_by_char) + 1,
            sum(len(tokens) + 1 for tokens in tokenized) // 64 + 1,
        )
        if 16 * shape[0] * shape[1] > MAX_AUTOMATON_BYTES:
            raise ValueError(
                "too many globs for one automaton; apply the rules in several groups"
            )
        self._enter, self._loop = np.zeros((2, *shape), np.uint64)
        self._start, self._accept = np.zeros((2, shape[1]), np.uint64)
        self._last_bits = np.zeros(len(globs), np.int64)

        bit = -1
        for glob_index, tokens in enumerate(tokenized):
            bit += 1
            self._start[bit // 64] |= _bit_mask(bit)
            for token in tokens:
                if token.startswith("*"):
                    self._loop[
                        non_slash_rows if token == "*" else slice(None), bit // 64
                    ] |= _bit_mask(bit)
                else:
                    bit += 1
                    self._enter[
                        non_slash_rows if token == "?" else row_by_char[token[-1]],
                        bit // 64,
                    ] |= _bit_mask(bit)
            self._accept[bit // 64] |= _bit_mask(bit)
            self._last_bits[glob_index] = bit

    def first_match(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching glob for each text, or the glob count if none matches."""
        matches = np.zeros(len(texts), np.int64)
        batch_size = max(1, _STATE_WORDS_PER_BATCH // len(self._start))
        for start in range(0, len(texts), batch_size):
            accepted = (
                self._final_states(texts[start : start + batch_size]) & self._accept
            )
            word_indices = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(word_indices)), word_indices]
            lowest_set_bits = 64 * word_indices + np.bitwise_count(
                ~bits & (bits - np.uint64(1))
            )
            glob_indices = np.searchsorted(self._last_bits, lowest_set_bits)
            matches[start : start + batch_size] = np.where(
                bits != 0, glob_indices, len(self._last_bits)
            )
        return matches

    def _final_states(self, texts: Sequence[str]) -> np.ndarray:
        """Run the automaton on all texts in lockstep. Sorting longest first keeps active texts in the leading rows."""
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        rows = np.searchsorted(self._alphabet, code_points)
        rows[self._alphabet.take(rows, mode="clip") != code_points] = len(
            self._alphabet
        )
        lengths = np.array([len(text) for text in texts])
        order = np.argsort(-lengths)
        starts = lengths_to_offsets(lengths)[order]
        states = np.tile(self._start, (len(texts), 1))
        for position, n_active in enumerate(
            np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        ):
            state = states[:n_active]
            row = rows[starts[:n_active] + position]
            shifted = state << np.uint64(1)
            shifted[:, 1:] |= state[:, :-1] >> np.uint64(63)
            state[:] = shifted & self._enter[row] | state & self._loop[row]
        return states[np.argsort(order)]


def _bit_mask(bit: int) -> np.uint64:
    return np.uint64(1 << bit % 64)
