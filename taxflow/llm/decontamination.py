"""Find passages of benchmark items in documents with one automaton over words.

Items and documents are normalised alike: A-Z lower-cased, words are runs of digits, letters a-z and
non-ASCII characters. Every window of ten consecutive item words becomes a pattern of an Aho-Corasick
automaton over spelled word numbers, so each document is scanned once however many items there are. Matches
are word positions, which map back to character offsets of the original text.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxflow.llm.common import held_by_worker, ASCII_LOWER, materialise, read_table, slices

WINDOW_WORDS = 10
#: UTF-8 bytes of benchmark text per automaton; about 250 MB of memory in each worker. A larger
#: benchmark is scanned in as many passes as it needs.
AUTOMATON_TEXT_BYTES = 512 << 10

_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in ASCII_LOWER)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOUND = "n_words long, runs array<struct<first:int,last:int>>, items array<string>, spans array<struct<start:int,end:int>>"


def normal_words(text: str | None) -> list[bytes]:
    """Words of a text in the form in which documents and items are compared."""
    return (text or "").encode().translate(_WORD_BYTES).split()


#: Letters that spell a word's number, one alphabet per place so that a match cannot start inside a
#: word. Small alphabets keep the automaton's nodes narrow; four places give 2**20 different words.
_ALPHABETS = tuple([chr(0x100 + 32 * place + digit) for digit in range(32)] for place in range(4))
_PLACES = len(_ALPHABETS)
_UNKNOWN = " " * _PLACES


def _spelling(number: int) -> str:
    return "".join(letters[number >> 5 * place & 31] for place, letters in enumerate(_ALPHABETS))


class PassageFinder:
    """Automaton over the windows of some items; `items` is a list of (item id, text)."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self._words: dict[bytes, str] = {}
        holders: dict[str, set[str | None]] = {}
        for item, text in items:
            words = [self._words.setdefault(w, _spelling(len(self._words))) for w in normal_words(text)]
            for start in range(max(1, len(words) - window + 1) if words else 0):
                holders.setdefault("".join(words[start:start + window]), set()).add(item)
        self._automaton = ahocorasick.Automaton()
        for spelled, names in holders.items():
            self._automaton.add_word(spelled, (len(spelled) // _PLACES, names))
        if holders:
            self._automaton.make_automaton()
        self._empty = not holders

    def find(self, text: str) -> tuple[int, list[tuple[int, int]], set[str | None]]:
        """Number of words, runs of hit words (first, last), and the items with a window in the text."""
        words, spelling = normal_words(text), self._words
        runs, items = [], set()
        if not self._empty:
            for end, (length, names) in self._automaton.iter("".join([spelling.get(w, _UNKNOWN) for w in words])):
                runs.append((end // _PLACES - length + 1, end // _PLACES))
                items |= names
        return len(words), runs, items


def merge_runs(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching runs joined, in order."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def _offsets(text: str, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Character offsets (end exclusive) of runs of words in the original text."""
    if not runs:
        return []
    words = [m.span() for m in _WORD.finditer(text)]
    return [(words[first][0], words[last][1]) for first, last in runs]


def _finder(items: bytes, window: int) -> PassageFinder:
    return PassageFinder(pickle.loads(items), window)


def _scan(text: Column, found: Column, items: bytes, window: int) -> Column:
    @F.pandas_udf(FOUND)
    def scan(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        finder = held_by_worker(_finder, items, window)
        for texts, before in batches:
            rows, earlier = [], zip(before["runs"], before["items"])
            for group in slices(texts):
                for text, (known_runs, known_items) in zip(group, earlier):
                    n_words, runs, names = finder.find(text)
                    runs = merge_runs(runs + [(r["first"], r["last"]) for r in known_runs])
                    names = {n for n in names if n is not None}.union(known_items)
                    rows.append((n_words, runs, sorted(names), _offsets(text, runs)))
            yield pd.DataFrame(rows, columns=["n_words", "runs", "items", "spans"])

    return scan(text, found)


def _benchmark_blocks(benchmark: DataFrame) -> Iterator[bytes]:
    """Items (id as text, text) in groups of bounded size, each pickled for one automaton."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("octet_length(text) > 0")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = total // AUTOMATON_TEXT_BYTES + 1
    for group in range(groups):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).distinct().collect()
        yield pickle.dumps(sorted((tuple(r) for r in rows), key=repr))


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Rows of `docs` as struct `doc`, with struct `found`: words, hit runs of words, items and offsets.

    An item shorter than `window` words is one pattern; an item without words has none. A null text
    has no words. An item without an id hits words but is not listed. Items may repeat.
    """
    nothing = F.from_json(F.lit('{"n_words":0,"runs":[],"items":[],"spans":[]}'), FOUND)
    marked = docs.select(F.struct("*").alias("doc"), nothing.alias("found"))
    for number, items in enumerate(_benchmark_blocks(benchmark)):
        if number:
            marked = materialise(marked, "passages")
        marked = marked.select("doc", _scan(F.col("doc.text"), F.col("found"), items, window).alias("found"))
    return marked


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document: words, words inside any benchmark window, and the items they come from.

    `items_sha256` is the digest of the item ids, sorted as text and joined by commas; `spans` are
    the hit passages as character offsets. Every row of `docs` gives one row.
    """
    hit = F.aggregate("found.runs", F.lit(0).cast("long"), lambda n, run: n + run["last"] - run["first"] + 1)
    return find_passages(docs.select("doc_id", "text"), benchmark, window).select(
        "doc.doc_id", "found.n_words", hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.runs") > 0).alias("contaminated"), "found.spans")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Documents of `docs`, all columns kept, that hold no passage of the benchmark."""
    clean = find_passages(docs, benchmark, window).where(F.size("found.runs") == 0)
    return clean.select(*[F.col("doc")[c].alias(c) for c in docs.columns])


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words in all documents."""
    return contamination_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("spans")
