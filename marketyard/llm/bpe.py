"""Byte-pair encoding of words for vocabularies with word ends, as the tokenizers library does it.

In such a vocabulary white space separates words and is dropped, so a text's tokens are those of its words
in order. Words repeat a lot: each worker encodes a word once and looks it up afterwards.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from marketyard.llm.words import Words, ranges

#: Stands for the end-of-word mark inside tokens; UTF-8 never holds this byte.
END = b"\xff"
_MARK = "</w>"
#: Characters that normalisation leaves alone, other than by simple lower case, and that ``re`` classes as below.
_PLAIN = re.compile(r"[\x21-\x7e¡-±´-¸º»¿-įı-ɏ]+")
#: How the supported vocabularies split words before encoding.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_split_plain = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+").findall
#: Entries, and numbers held by them, that a worker remembers before it starts anew; longer pieces are not remembered.
_KEPT_WORDS, _KEPT_PIECES, _KEPT_PAIRS, _KEPT_NUMBERS, _KEPT_LENGTH = 700_000, 250_000, 250_000, 8_000_000, 64


#: Korean vowels and final consonants, which join the syllable before them.
_JAMO = re.compile(r"[\u1160-\u11ff\ud7b0-\ud7ff]")


def _normal(text: str) -> str:
    """The text as the vocabulary's normalisation leaves it."""
    return "".join(c.lower() for c in unicodedata.normalize("NFC", text))


def _byte_symbols() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write for the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
#: Beginnings of words whose counts a worker remembers.
_KEPT_BEGINNINGS = 1_000_000
#: Shorter pieces are counted by encoding each new beginning, which takes a quarter of the time there.
_LONG = 64


class WordEncoder:
    """Encodes single words with the vocabulary of a tokenizer file's text."""

    def __init__(self, definition: str) -> None:
        self.library = Tokenizer.from_str(definition)
        self.library.no_padding()
        self.library.no_truncation()
        spec = json.loads(definition)
        model, split = spec["model"], json.dumps(spec["pre_tokenizer"])
        if model["type"] != "BPE" or model["end_of_word_suffix"] != _MARK or json.dumps(_SPLIT) not in split:
            raise ValueError("the tokenizer is not a byte-pair encoding with word ends")
        self.special = [t["content"] for t in spec["added_tokens"]]
        symbols, special = _byte_symbols(), set(self.special)
        self.ranks = {
            bytes(symbols[c] for c in (t[: -len(_MARK)] if len(t) > len(_MARK) and t.endswith(_MARK) else t))
            + (END if len(t) > len(_MARK) and t.endswith(_MARK) else b""): i
            for t, i in model["vocab"].items()
            if t not in special
        }
        self.merge = tiktoken.Encoding("words", pat_str=".", mergeable_ranks=self.ranks, special_tokens={})._core_bpe.encode_single_piece
        self.split = regex.compile(_SPLIT)
        self.longest = max(map(len, self.ranks))
        self.inside = {t for t in self.ranks if not t.endswith(END)}
        self.ending = {t[:-1] for t in self.ranks if t.endswith(END)}
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self.counted: dict[str, int] = {}
        self.encoded: dict[str, list[int]] = {}

    def ids(self, word: str) -> list[int]:
        """The word's token ids."""
        if not _PLAIN.fullmatch(word) or "<|" in word:
            return self.library.encode(word, add_special_tokens=False).ids
        out, known = [], self.encoded
        for piece in _split_plain(word.lower()):
            ids = known.get(piece)
            if ids is None:
                ids = self.merge(piece.encode() + END)
                if len(known) >= _KEPT_PIECES:
                    known.clear()
                if len(piece) <= _KEPT_LENGTH:
                    known[piece] = ids
            out += ids
        return out

    def _stay_apart(self, a: bytes, b: bytes) -> bool:
        """Whether encoding the bytes of two tokens gives those two again."""
        known = self.pairs.get((a, b))
        if known is None:
            if len(self.pairs) >= _KEPT_PAIRS:
                self.pairs.clear()
            known = self.pairs[a, b] = self.merge(a + b) == [self.ranks[a], self.ranks[b]]
        return known

    def _piece_counts(self, piece: str) -> list[int]:
        """Tokens of each prefix of a piece that the splitting leaves whole; equal beginnings are encoded once."""
        if len(piece) > _LONG:
            return self._long_piece_counts(piece)
        counted = self.counted
        if len(counted) >= _KEPT_BEGINNINGS:
            counted.clear()
        counts = []
        for i in range(1, len(piece) + 1):
            prefix = piece[:i]
            n = counted.get(prefix)
            if n is None:
                n = counted[prefix] = len(self.merge(prefix.encode() + END))
            counts.append(n)
        return counts

    def _long_piece_counts(self, piece: str) -> list[int]:
        """Tokens of each prefix of a long piece, in steps that do not grow with its length.

        The encoding of a prefix is that of a shorter prefix and one more token, and the right token is the
        only one that would not merge differently with the token before it. ``inner`` treats the prefix as
        the start of a longer word, ``whole`` as a whole one.
        """
        data, apart = piece.encode(), self._stay_apart
        inner, begin, whole = [0], [0], []
        for i in range(1, len(data) + 1):
            # Tokens within a word, then those that end one; the latter only count where a character ends.
            for tokens, end in ((self.inside, b""), (self.ending, END)):
                if end and i < len(data) and data[i] & 0xC0 == 0x80:
                    continue
                for j in range(max(0, i - self.longest), i):
                    token = data[j:i]
                    if token in tokens and (not j or apart(data[begin[j] : j], token + end)):
                        break
                else:
                    raise ValueError("the vocabulary lacks single bytes")
                if end:
                    whole.append(inner[j] + 1)
                else:
                    inner.append(inner[j] + 1)
                    begin.append(j)
        return whole

    def prefix_counts(self, word: str) -> list[int]:
        """Tokens of the word's first 1, 2, ... code points, each taken as a text of its own."""
        if _PLAIN.fullmatch(word) and "'" not in word and "<|" not in word:
            counts, done = [], 0
            for piece in _split_plain(word.lower()):
                counts += [done + x for x in self._piece_counts(piece)] if done else self._piece_counts(piece)
                done = counts[-1]
            return counts
        special = min((x for x in self.special if x in word), key=word.index, default=None)
        if special is not None:
            return self._around_special(word, special)
        if unicodedata.is_normalized("NFC", word) and all(len(c.lower()) == 1 for c in word):
            return self._lower_counts("".join(c.lower() for c in word))
        return self._composed_counts(word)

    def _around_special(self, word: str, special: str) -> list[int]:
        """Prefix counts of a word with a special token, which splits it; unfinished, that token is plain text."""
        at = word.index(special)
        counts = self.prefix_counts(word[:at]) if at else []
        counts += [self._tokens(word[: at + i]) for i in range(1, len(special))]
        done, rest = self._tokens(word[: at + len(special)]), word[at + len(special) :]
        return [*counts, done, *((done + x for x in self.prefix_counts(rest)) if rest else [])]

    def _composed_counts(self, word: str) -> list[int]:
        """Prefix counts of a word that normalisation changes.

        A letter and the marks behind it are normalised apart from others, so most prefixes are prefixes of the normal form too.
        Only one that ends between a letter and a mark that changes it is encoded by itself.
        """
        starts = [i for i, c in enumerate(word) if not i or not (unicodedata.category(c)[0] == "M" or _JAMO.match(c))] + [len(word)]
        parts = [_normal(word[a:b]) for a, b in zip(starts, starts[1:])]
        whole, counts, before = self._lower_counts("".join(parts)), [], 0
        for a, b, part in zip(starts, starts[1:], parts):
            for i in range(a + 1, b + 1):
                so_far = _normal(word[a:i])
                counts.append(whole[before + len(so_far) - 1] if part.startswith(so_far) else self._tokens(word[:i]))
            before += len(part)
        return counts

    def _tokens(self, text: str) -> int:
        return len(self.library.encode(text, add_special_tokens=False))

    def _lower_counts(self, text: str) -> list[int]:
        """Prefix counts of a word in normal form."""
        counts, done = [], 0
        for found in self.split.finditer(text):
            piece = found[0]
            counts += [done] * (found.start() - len(counts))
            if piece[0] == "'" and len(piece) > 1 and piece[1].isalpha():
                parts = [[self._piece_counts(x)[-1] for x in self.split.findall(piece[:i])] for i in range(1, len(piece) + 1)]
                counts += [done + sum(x) for x in parts]
            elif done:
                counts += [done + x for x in self._piece_counts(piece)]
            else:
                counts += self._piece_counts(piece)
            done = counts[-1]
        return counts + [done] * (len(text) - len(counts))


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


class WordTable:
    """Remembers a list of numbers for every word seen, and looks up all words of a slice at once.

    Words are known by their hashes, in ascending order beside their places: a tenth of the memory of a dictionary, which counts as
    a worker keeps its table between tasks.
    """

    def __init__(self, numbers_of: Callable[[str], list[int]]) -> None:
        self.numbers_of = numbers_of
        self._clear()

    def _clear(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.place = np.zeros(0, np.int32)
        self.values = np.zeros(1 << 16, np.int32)
        self.starts = np.zeros(1 << 16, np.int64)
        self.used = 0

    def _add(self, lists: list[list[int]]) -> None:
        flat = np.array(list(chain.from_iterable(lists)), np.int32)
        first, total = len(self.place), self.used + len(flat)
        while len(self.values) < total:
            self.values = np.concatenate([self.values, np.zeros_like(self.values)])
        while len(self.starts) < first + len(lists) + 1:
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
        self.values[self.used : total] = flat
        self.starts[first + 1 : first + len(lists) + 1] = self.used + np.cumsum([len(x) for x in lists])
        self.used = total

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """How many numbers each word has, and all their numbers one after the other."""
        if len(self.place) > _KEPT_WORDS or self.used > _KEPT_NUMBERS:
            self._clear()
        hashes, sample, back = np.unique(words.hashes(), return_index=True, return_inverse=True)
        near = np.searchsorted(self.known, hashes)
        seen = near < len(self.known)
        seen[seen] = self.known[near[seen]] == hashes[seen]
        at = np.zeros(len(hashes), np.int64)
        at[seen] = self.place[near[seen]]
        new = np.flatnonzero(~seen)
        if len(new):
            data = words.data.tobytes()
            spans = zip(words.start[sample[new]].tolist(), words.end[sample[new]].tolist())
            at[new] = len(self.place) + np.arange(len(new))
            self._add([self.numbers_of(data[a:b].decode()) for a, b in spans])
            self.known = np.insert(self.known, near[new], hashes[new])
            self.place = np.insert(self.place, near[new], at[new])
        at = at[back]
        size = self.starts[at + 1] - self.starts[at]
        return size, self.values[ranges(self.starts[at], size)]


@lru_cache(maxsize=4)
def word_table(definition: str, kind: str) -> WordTable:
    """The worker's table of ``ids`` or ``prefix_counts`` for a tokenizer."""
    return WordTable(getattr(word_encoder(definition), kind))
