"""Rearranges texts so that a model learns to fill in their middle.

A text is cut at two random places into prefix, middle and suffix. The middle moves to the end, behind marks that
say which part is which: as prefix, suffix, middle ("psm") or as suffix, prefix, middle ("spm"). Cuts fall between
units: a word with the blanks before it, or the blanks at the end of a text.

Units are found without looking at single bytes. A slice of texts is read as 64-bit words; a few additions and masks
mark the last byte of every unit in eight bytes at a time. Counting the marks of each word, and summing up the counts,
gives the number of units before any place, and a search in the sums gives the word where a given unit ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketyard.llm.columns import col, packed, unpacked
from marketyard.llm.words import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def _each(byte: int) -> np.uint64:
    """The byte in all eight places of a word."""
    return np.uint64(byte * 0x0101010101010101)


_HIGH, _LOW = _each(0x80), _each(0x7F)
_ONE, _SEVEN, _EIGHT, _TOP = np.uint64(1), np.uint64(7), np.uint64(8), np.uint64(56)


def _at_least(x: np.ndarray, byte: int) -> np.ndarray:
    """The high bit of every byte whose lower seven bits are ``byte`` or more."""
    return ((x & _LOW) + _each(0x80 - byte)) & _HIGH


def _blanks(x: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is a space, or one of the controls from tab to carriage return."""
    control = _at_least(x, 0x09) & ~_at_least(x, 0x0E)
    space = _at_least(x, 0x20) & ~_at_least(x, 0x21)
    return (control | space) & ~x & _HIGH


@dataclass
class Marks:
    """Marked bytes, as high bits of little-endian words, and the number of marks before each word."""

    words: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray) -> Marks:
        return cls(words, np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)]))

    def rank(self, at: np.ndarray) -> np.ndarray:
        """How many marked bytes lie before each byte position."""
        word, rest = at >> 3, (at & 7).astype(np.uint64)
        below = (_ONE << (_EIGHT * rest)) - _ONE
        return self.before[word] + np.bitwise_count(self.words[word] & below)

    def select(self, number: np.ndarray) -> np.ndarray:
        """The position of the marked byte with each number, counted from 0."""
        word = np.searchsorted(self.before, number, "right") - 1
        left = number - self.before[word]
        marks = self.words[word]
        for _ in range(7):
            # Clearing the lowest mark of a word brings its next one to the front.
            marks = np.where(left > 0, marks & (marks - _ONE), marks)
            left = left - 1
        return word * 8 + (np.bitwise_count((marks & -marks) - _ONE) >> 3).astype(np.int64)


def find_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Marks, Marks]:
    """The bytes of the texts, where each text begins and ends in them, their unit ends, and their first bytes of characters."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    low, high = int(bounds[0]), int(bounds[-1])
    bounds = bounds - low
    # One word more than needed: the byte behind the last one is looked at too.
    padded = np.zeros((high - low) // 8 * 8 + 16, np.uint8)
    if high > low:
        padded[: high - low] = np.frombuffer(texts.buffers()[2], np.uint8)[low:high]
    words = padded.view("<u8").astype(np.uint64, copy=False)
    blank = _blanks(words)
    following = blank >> _EIGHT
    following[:-1] |= blank[1:] << _TOP
    ends = ~blank & following & _HIGH
    last = bounds[1:][np.diff(bounds) > 0] - 1
    np.bitwise_or.at(ends, last >> 3, _ONE << (_EIGHT * (last & 7).astype(np.uint64) + _SEVEN))
    starts = ~(words & ~(words << _ONE)) & _HIGH
    return padded, bounds, Marks.of(ends), Marks.of(starts)


def _rearranged(batch: pa.RecordBatch, texts: pa.Array, at: int) -> pa.RecordBatch:
    """Cut and rearrange one slice of a batch's texts; ``at`` is the place of its first text."""
    rows = batch.slice(at, len(texts))
    data, bounds, ends, starts = find_units(texts)
    low, high = bounds[:-1], bounds[1:]
    first = ends.rank(low)
    n = ends.rank(high) - first
    one, two = (rows.column(c).to_numpy() % (n + 1) for c in ("h1", "h2"))
    spots = []
    for units in (np.minimum(one, two), np.maximum(one, two)):
        spot = low.copy()
        some = units > 0
        spot[some] = ends.select((first + units - 1)[some]) + 1
        spots.append(spot)
    chars = [starts.rank(x) for x in (low, *spots)]
    forms = rows.column("form").to_pylist()
    plain = np.array([f == "plain" for f in forms], bool)
    whole = memoryview(data)
    p, s, m = (x.encode() for x in (PREFIX, SUFFIX, MIDDLE))
    out = []
    for form, a, b, c, d in zip(forms, low.tolist(), *(x.tolist() for x in spots), high.tolist()):
        if form == "plain":
            out.append(bytes(whole[a:d]))
        elif form == "psm":
            out.append(b"".join((p, whole[a:b], s, whole[c:d], m, whole[b:c])))
        else:
            out.append(b"".join((s, whole[c:d], p, whole[a:b], m, whole[b:c])))
    sizes = [pa.array(chars[i + 1] - chars[i], pa.int64(), mask=plain) for i in (0, 1)]
    kept = [rows.column("row"), pa.array(n), rows.column("form")]
    return pa.RecordBatch.from_arrays([*kept, *sizes, pa.array(out, pa.binary()).cast(pa.string())], ["row", "n_units", "form", "prefix_chars", "middle_chars", "output"])


def _rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in text_slices(batch.column("text")):
            yield _rearranged(batch, texts, at)


def fill_in_middle(docs: DataFrame, rate: int = 50, suffix_first: int = 80, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rearrange about ``rate`` percent of the texts, of these ``suffix_first`` percent with the suffix first.

    Adds to the input rows, in place of columns of those names: ``n_units``; ``form`` ("plain", "psm" or "spm");
    ``prefix_chars`` and ``middle_chars`` (null if plain); and ``output``, the rearranged text. All choices follow from
    ``seed`` and the id, so reruns agree and repeated rows are treated alike; a null id counts as one more id. Null texts
    count as empty. Empty texts, and texts that hold one of the marks already, stay plain.
    """
    text = F.coalesce(col(text_col), F.lit(""))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(col(id_col).cast("string"), F.lit(""))), 256)
    h = [F.conv(F.substring(drawn, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = F.when((text == "") | marked | (h[2] % 100 >= rate), "plain").when(h[3] % 100 < suffix_first, "spm").otherwise("psm")
    rows = packed(docs, None, text=text, h1=h[0], h2=h[1], form=form)
    made = "n_units long, form string, prefix_chars long, middle_chars long, output string"
    schema = rows.select("row", *[F.lit(None).cast(t).alias(c) for c, t in (x.split() for x in made.split(", "))]).schema
    return unpacked(rows.mapInArrow(_rearrange, schema), docs.columns, **{c.split()[0]: F.col(c.split()[0]) for c in made.split(", ")})


def original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given, from its output and form.

    The marks can be told from the text: none of them occurs in a text that was rearranged.
    """
    first, rest = F.when(form == "psm", F.lit(SUFFIX)).otherwise(F.lit(PREFIX)), F.substring(output, len(PREFIX) + 1, 2**31 - 1)
    one, two = F.split_part(rest, first, F.lit(1)), F.split_part(F.split_part(rest, first, F.lit(2)), F.lit(MIDDLE), F.lit(1))
    middle = F.split_part(rest, F.lit(MIDDLE), F.lit(2))
    return F.when(form == "plain", output).when(form == "psm", F.concat(one, middle, two)).otherwise(F.concat(two, middle, one))
