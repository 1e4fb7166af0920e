"""Judging web pages by their addresses: host and path rules first, a weighted vocabulary otherwise.

The vocabulary's terms are searched for in one pass over each address with an
Aho-Corasick automaton.  A term counts only where it stands alone, between
characters that are neither letters nor digits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One of these terms is enough to reject an address.
STRICT_TERMS = ("adult", "casino", "cheap-pills", "escort", "hentai", "malware", "nude", "phishing", "pills", "porn", "sex",
                "viagra", "warez", "xxx")
#: Terms that harmless addresses hold too; several different ones together reject.
SOFT_TERMS = ("bet", "bonus", "cheap", "crack", "dating", "deal", "discount", "download", "free", "hot", "jackpot", "loan",
              "poker", "torrent", "win")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    for i, char in enumerate(rest):
        if char in "/?#":
            tail = rest[i:].partition("?")[0].partition("#")[0]
            return rest[:i].translate(_LOWER), tail
    return rest.translate(_LOWER), ""


def longest_rule(host: str, path: str, rules: Mapping[str, Mapping[str, str]]) -> tuple[str | None, str | None]:
    """The longest rule that fits, and its verdict; ``rules`` maps a host to the verdicts of its path prefixes."""
    best: tuple[str | None, str | None] = (None, None)
    while host:
        for prefix, verdict in rules.get(host, {}).items():
            if path.startswith(prefix) and (best[0] is None or len(host + prefix) > len(best[0])):
                best = (host + prefix, verdict)
        host = host.partition(".")[2]
    return best


def judge_urls(pages: DataFrame, rules: Mapping[str, str], id_col: str = "page_id", url_col: str = "url",
               strict: Iterable[str] = STRICT_TERMS, soft: Iterable[str] = SOFT_TERMS, soft_limit: int = 2) -> DataFrame:
    """``(id_col, host, path, rule, verdict, strict_hits, soft_hits)`` for every row.

    ``rules`` maps strings such as ``example.com/en/`` to ``allow`` or ``block``.
    A rule holds for its host and all subdomains, for paths that start with its
    path; of several, the longest wins.  Where none fits, ``rule`` is null and the
    page is blocked if its address holds a strict term or at least ``soft_limit``
    different soft ones.  A null or malformed address has an empty host and path
    and is allowed unless its text holds such terms.
    """
    by_host: dict[str, dict[str, str]] = {}
    for rule, verdict in rules.items():
        host, slash, path = rule.partition("/")
        by_host.setdefault(host, {})[slash + path] = verdict
    weights = {**{term: "soft" for term in soft}, **{term: "strict" for term in strict}}
    id_type = pages.schema[id_col].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for term in weights:
            automaton.add_word(term, term)
        automaton.make_automaton()
        for batch in batches:
            rows = []
            for url in batch.column(1).to_pylist():
                host, path = split_url(url)
                rule, verdict = longest_rule(host, path, by_host)
                text = (url or "").translate(_LOWER)
                found = {term for end, term in (automaton.iter(text) if weights else ())
                         if not text[end + 1:end + 2].isalnum() and not text[:end - len(term) + 1][-1:].isalnum()}
                hits = [sum(weights[term] == kind for term in found) for kind in ("strict", "soft")]
                rows.append((host, path, rule, verdict or ("block" if hits[0] or hits[1] >= soft_limit else "allow"), *hits))
            columns = list(zip(*rows)) or [()] * 6
            types = [pa.string()] * 4 + [pa.int32()] * 2
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, types)],
                                             [id_col, "host", "path", "rule", "verdict", "strict_hits", "soft_hits"])

    return pages.select(F.col(id_col), F.col(url_col).cast("string").alias("url")).mapInArrow(
        judge, f"`{id_col}` {id_type}, host string, path string, rule string, verdict string, strict_hits int, soft_hits int")
