"""Find passages of benchmark items in a corpus, and cut them out."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mastery.llm.common import with_text_columns
from mastery.llm.fm_index import FMIndex
from mastery.llm.words import ALPHANUMERIC, Words, text_bytes

BLOCK_CHARS = 16 << 20
_SPANS = T.ArrayType(T.StructType().add("start", "integer").add("end", "integer").add("next", "integer"))


class Phrases:
    """Every window of `width` words of the items, as numbers of a vocabulary;
    an item of fewer words is one window."""

    def __init__(self, items: list[tuple[str, str]], width: int):
        words = Words(*text_bytes(pa.array([text for _, text in items], pa.string())), ALPHANUMERIC)
        self.vocabulary, number = np.unique(words.hashes(), return_inverse=True)
        owners: dict[tuple[int, ...], set[str]] = {}
        for (item, _), a, b in zip(items, words.first[:-1].tolist(), words.first[1:].tolist()):
            sequence = (number[a:b] + 1).tolist()
            for i in range(max(1, b - a - width + 1) if b > a else 0):
                owners.setdefault(tuple(sequence[i : i + width]), set()).add(item)
        self.shortest = min(map(len, owners), default=1)
        self.by_length = []
        for n in sorted({len(w) for w in owners}):
            some = [w for w in owners if len(w) == n]
            self.by_length.append((np.array(some), [sorted(owners[w]) for w in some]))

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Vocabulary numbers of words, 0 for any other word."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.searchsorted(self.vocabulary, hashes)
        at[at == len(self.vocabulary)] = 0
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)


def _stretches(numbers: np.ndarray, first: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Known words that stand in stretches long enough for a window, each
    stretch followed by a 0, with their places among all words (-1 for a 0)."""
    known = np.append(numbers > 0, False)
    begins = known.copy()
    cut = np.zeros(len(known), bool)
    cut[first] = True
    begins[1:] &= ~known[:-1] | cut[1:]
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(known & np.append(~known[1:] | begins[1:], True)) + 1
    long = ends - starts >= shortest
    starts, size = starts[long], ends[long] - starts[long] + 1
    place = np.repeat(starts - np.cumsum(size) + size, size) + np.arange(int(size.sum()))
    place[np.cumsum(size) - 1] = -1
    return np.where(place < 0, 0, np.append(numbers, 0)[place]), place


def _search(phrases: Phrases):
    def run(data: np.ndarray, offsets: np.ndarray) -> list:
        words = Words(data, offsets, ALPHANUMERIC)
        n_words = np.diff(words.first)
        cover = np.zeros(len(words.starts) + 1, np.int64)
        items: list[set[str]] = [set() for _ in n_words]
        sequence, place = _stretches(phrases.numbers(words.hashes()), words.first, phrases.shortest)
        if len(sequence):
            index = FMIndex(sequence)
            for windows, owners in phrases.by_length:
                window, position = index.find(windows)
                at = place[position]
                np.add.at(cover, at, 1)
                np.add.at(cover, at + windows.shape[1], -1)
                text = np.searchsorted(words.first, at, "right") - 1
                for t, w in np.unique(np.stack([text, window], 1), axis=0).tolist():
                    items[t].update(owners[w])
        hit = np.flatnonzero(np.cumsum(cover)[:-1] > 0)
        text = np.searchsorted(words.first, hit, "right") - 1
        places = (words.starts[hit], words.ends[hit], np.append(words.starts, offsets[-1])[hit + 1])
        spans = pa.StructArray.from_arrays([pa.array(p - offsets[text], pa.int32()) for p in places], ["start", "end", "next"])
        bounds = pa.array(np.searchsorted(text, np.arange(len(offsets))), pa.int32())
        return [n_words, pa.ListArray.from_arrays(bounds, spans), [sorted(s) for s in items]]

    return run


def _blocks(benchmark: DataFrame, text: str, item: str, limit: int) -> list[list[tuple[str, str]]]:
    """The items in blocks of about `limit` characters, so that no task holds
    more than one block's index at a time."""
    items = benchmark.where(F.col(text).isNotNull()).select(F.coalesce(F.col(item).cast("string"), F.lit("")), F.col(text).cast("string"))
    out: list[list[tuple[str, str]]] = [[]]
    size = 0
    for row in items.toLocalIterator():
        if size > limit:
            out.append([])
            size = 0
        out[-1].append((row[0], row[1]))
        size += len(row[1])
    return out


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_column: str = "item_id", width: int = 10,
    keep_text: bool = False, block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Find every occurrence in the documents of `width` consecutive words of a
    benchmark item, or of a whole shorter item.

    Appends n_words, hit_words (the byte range of every word inside an
    occurrence, up to the next word if that is hit too) and items (the ids with
    occurrences, as sorted strings; an item without an id shows as ''). Input
    columns of these names are replaced. Words are runs of digits, letters and
    characters beyond ASCII, with A-Z lower-cased. Null and empty texts have no
    words, and null or wordless items no windows.

    Each slice of the corpus gets an FM-index of the words that could be part of
    a window; phrases are searched backwards through wavelet ranks and located
    by sampled positions. The benchmark is the query set: it goes to every task,
    in blocks of `block_chars`, with one pass over the corpus for each block.
    """
    schema = T.StructType().add("n_words", "long").add("hit_words", _SPANS).add("items", T.ArrayType(T.StringType()))
    blocks = _blocks(benchmark, text, item_column, block_chars)
    found = docs
    for i, items in enumerate(blocks):
        one = T.StructType([T.StructField(f.name if not i else f"_{f.name}", f.dataType) for f in schema])
        found = with_text_columns(found, text, _search(Phrases(items, width)), one, keep_text=keep_text or i < len(blocks) - 1)
        if i:
            union = lambda c: F.array_sort(F.array_union(c, f"_{c}"))
            found = found.withColumns({c: union(c) for c in ("hit_words", "items")}).drop("_n_words", "_hit_words", "_items")
    following = F.expr("slice(hit_words, 2, greatest(size(hit_words) - 1, 0))")
    until = lambda w, after: F.when(after["start"] == w["next"], w["next"]).otherwise(w["end"])
    joined = F.zip_with("hit_words", following, lambda w, after: F.struct(w["start"].alias("start"), until(w, after).alias("end")))
    return found.withColumn("hit_words", joined)

