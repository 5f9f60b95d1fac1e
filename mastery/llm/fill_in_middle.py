"""Fill-in-the-middle texts: cut a text in three and put the middle part last.

A model trained on such texts learns to write what belongs between a given
beginning and a given end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mastery.llm.common import string_array, with_text_columns

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = 3  # bytes of a marker
PLAIN, PSM, SPM = "plain", "psm", "spm"
BLOCK = 1 << 20
_COUNTED = 1 << 12

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_CHARACTER = np.ones(256, bool)  # first bytes of UTF-8 characters
_CHARACTER[128:192] = False


class _Marked:
    """Counts the marked positions before a place, and finds the k-th one, by a
    count for each block, so that long texts need little besides the marks."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        counts = np.add.reduceat(marks, np.arange(0, len(marks), _COUNTED), dtype=np.int64) if len(marks) else []
        self.before = np.append(0, np.cumsum(counts)).astype(np.int64)

    def count(self, upto: int) -> int:
        block = upto // _COUNTED
        return int(self.before[block]) + int(np.count_nonzero(self.marks[block * _COUNTED : upto]))

    def find(self, k: int) -> int:
        block = int(np.searchsorted(self.before, k, "right")) - 1
        if block == len(self.before) - 1:
            return len(self.marks)
        lo = block * _COUNTED
        return lo + int(np.flatnonzero(self.marks[lo : lo + _COUNTED])[k - self.before[block]])


def _shifts(starts: np.ndarray, shifts: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes' places, how far each one moves), block by block. Segment i begins
    at starts[i], in ascending order, and moves by shifts[i]."""
    jumps = np.diff(shifts, prepend=0)
    carried = 0
    for lo in range(0, size, BLOCK):
        hi = min(lo + BLOCK, size)
        i, j = np.searchsorted(starts, [lo, hi])
        difference = np.zeros(hi - lo, np.int64)
        difference[0] = carried
        np.add.at(difference, starts[i:j] - lo, jumps[i:j])
        shift = np.cumsum(difference)
        carried = shift[-1]
        yield np.arange(lo, hi), shift


class _Layout:
    """Where the parts and markers of each text lie in the outputs, given the
    form of each text and the bytes of its parts."""

    def __init__(self, form: np.ndarray, prefix: np.ndarray, middle: np.ndarray, suffix: np.ndarray):
        self.marked = form != PLAIN
        size = prefix + middle + suffix
        self.source = np.append(0, np.cumsum(size))
        self.output = np.append(0, np.cumsum(size + 3 * MARK * self.marked))
        start, spm = self.output[:-1], form == SPM
        self.prefix = start + np.where(spm, 2 * MARK + suffix, MARK * self.marked)
        self.suffix = start + np.where(spm, MARK, 2 * MARK + prefix)
        self.middle = start + 3 * MARK + prefix + suffix
        text = self.source[:-1]
        self.starts = np.stack([text, text + prefix, text + prefix + middle], 1).ravel()
        self.shifts = np.stack([self.prefix, self.middle, self.suffix], 1).ravel() - self.starts

    def scatter(self, data: np.ndarray) -> np.ndarray:
        out = np.empty(self.output[-1], np.uint8)
        for at, shift in _shifts(self.starts, self.shifts, len(data)):
            out[at + shift] = data[at]
        for marker, places in ((PREFIX, self.prefix), (SUFFIX, self.suffix), (MIDDLE, self.middle)):
            for k, byte in enumerate(marker):
                out[places[self.marked] - MARK + k] = byte
        return out

    def gather(self, output: np.ndarray) -> np.ndarray:
        data = np.empty(self.source[-1], np.uint8)
        for at, shift in _shifts(self.starts, self.shifts, len(data)):
            data[at] = output[at + shift]
        return data


def _transform(plain_percent: int, spm_percent: int):
    def run(data: np.ndarray, offsets: np.ndarray, draws: pa.Array) -> list:
        character, letter = _CHARACTER[data], _LETTER[data]
        first = np.zeros(len(data) + 1, bool)
        first[offsets] = True
        unit = _Marked(character & ~(letter & np.append(False, letter[:-1]) & ~first[:-1]))
        character = _Marked(character)
        raw, rows = data.tobytes(), len(offsets) - 1
        n, form = np.zeros(rows, np.int64), np.full(rows, PLAIN, object)
        cut = np.stack([offsets[1:], offsets[1:]], 1)
        chars: list[list] = [[None] * rows, [None] * rows]
        for i, (a, b, draw) in enumerate(zip(offsets.tolist(), offsets[1:].tolist(), draws)):
            before = unit.count(a)
            n[i] = unit.count(b) - before
            h = [int(x) for x in np.frombuffer(draw.as_py(), ">u4", 4)]
            if a == b or h[2] % 100 >= 100 - plain_percent or any(raw.find(m, a, b) >= 0 for m in (PREFIX, SUFFIX, MIDDLE)):
                continue
            form[i] = SPM if h[3] % 100 < spm_percent else PSM
            places = sorted(x % (int(n[i]) + 1) for x in h[:2])
            cut[i] = [b if k == n[i] else unit.find(before + k) for k in places]
            upto = [character.count(int(x)) for x in (a, *cut[i])]
            chars[0][i], chars[1][i] = upto[1] - upto[0], upto[2] - upto[1]
        layout = _Layout(form, cut[:, 0] - offsets[:-1], cut[:, 1] - cut[:, 0], offsets[1:] - cut[:, 1])
        return [n, form.tolist(), *chars, string_array(layout.scatter(data), layout.output)]

    return run


def _restore(data: np.ndarray, offsets: np.ndarray, forms: pa.Array) -> list:
    raw, form = data.tobytes(), np.array(forms.to_pylist(), object)
    parts = np.zeros((len(form), 3), np.int64)
    for i, (a, b) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
        if form[i] not in (PSM, SPM):
            parts[i, 0], form[i] = b - a, PLAIN
            continue
        second = raw.index(SUFFIX if form[i] == PSM else PREFIX, a + MARK, b)
        third = raw.index(MIDDLE, second + MARK, b)
        outer = [second - a - MARK, third - second - MARK]
        parts[i] = [outer[form[i] == SPM], b - third - MARK, outer[form[i] == PSM]]
    layout = _Layout(form, *parts.T)
    return [string_array(layout.gather(data), layout.source)]


def _draws(id_column: str, seed: str) -> Column:
    return F.unhex(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256))


def fill_in_middle(
    docs: DataFrame, text: str = "text", id_column: str = "doc_id", seed: str = "1", plain_percent: int = 10, spm_percent: int = 20
) -> DataFrame:
    """Cut every text at two random places and put its middle part last.

    Returns the input columns but the text, with n_units (runs of the letters
    A-Z and single other characters, between which a text may be cut), form,
    prefix_chars and middle_chars (characters before and between the cuts) and
    output. Input columns of these names are replaced. The form is

    - psm: `<P>`prefix`<S>`suffix`<M>`middle
    - spm: `<S>`suffix`<P>`prefix`<M>`middle, `spm_percent` of the cut texts
    - plain: the text itself, without counts of characters: `plain_percent` of
      all, and every text that is null, empty or has one of the markers in it.

    The draws depend on `seed` and the id alone: reruns and repeated ids agree,
    and rows without an id all draw alike. Parts may be empty. Texts are moved
    as bytes, many at a time: a difference array gives each byte its shift.
    """
    added = T.StructType().add("n_units", "long").add("form", "string")
    added = added.add("prefix_chars", "long").add("middle_chars", "long").add("output", "string")
    drawn = docs.withColumn("_draws", _draws(id_column, seed))
    return with_text_columns(drawn, text, _transform(plain_percent, spm_percent), added, keep_text=False, using=["_draws"]).drop("_draws")


def restore_text(docs: DataFrame, output: str = "output", form: str = "form") -> DataFrame:
    """Append restored: the text that `fill_in_middle` made each output from.

    An output of another or no form is taken as it is; a null one is empty."""
    return with_text_columns(docs, output, _restore, T.StructType().add("restored", "string"), using=[form])
