"""Token ids of whole texts, with each distinct word encoded once.

Both tokenizer kinds here never join characters across a space, so the ids of a
text are the ids of its words in a row. Words repeat far more often than texts
do; a bounded memory of encoded words saves most of the library's work."""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa

from sinopse.llm.lines import word_hashes
from sinopse.llm.texts import once_per_stage

MOST_WORDS = 150_000
#: Parts of words in arrays take a fifth of the room.
MOST_PARTS = 400_000
SPACE_MARK = "▁".encode()
_INNER_SPACE = re.compile(rb"(?<=[^ ]) (?=[^ ])")

#: Byte-level BPE writes a byte as the character of that number if it is visible in
#: Latin-1, and the others, in order, as the characters from 256 on. Spaces only part words here.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_SIGNS = np.arange(256, dtype="<u4")
_SIGNS[[byte for byte in range(256) if byte not in _VISIBLE]] = np.arange(256, 512 - len(_VISIBLE))
_SIGNS[32] = 32
#: For each character of Latin-1: its lower case; and whether it is white space (0), a letter (1), a number (2) or another (3).
_LATIN_LOWER = np.array([ord(chr(code).lower()) for code in range(256)], np.uint8)
_LATIN_KINDS = np.array([0 if code in b"\t\n\v\f\r \x85\xa0" else {"L": 1, "N": 2}.get(unicodedata.category(chr(code))[0], 3) for code in range(256)], np.uint8)


class WordMemory:
    """What words were turned into, for those met lately.

    A full memory becomes the older one, and its words move to the new one as they
    are met again. So common words are never learned twice, and rare ones go."""

    def __init__(self, learn: Callable[[list], Iterable[tuple]]) -> None:
        self.learn = learn
        self.recent: dict[Any, Any] = {}
        self.older: dict[Any, Any] = {}

    def holding(self, words: set) -> dict[Any, Any]:
        """The results for ``words``, among others."""
        if len(self.recent) > MOST_WORDS:
            self.older, self.recent = self.recent, {}
        missing = words - self.recent.keys()
        self.recent.update((word, self.older[word]) for word in missing & self.older.keys())
        self.recent.update(self.learn(list(missing - self.older.keys())))
        return self.recent


class PieceVocabulary:
    """A SentencePiece model. A space begins a word's first piece, so a text is
    cut only at single spaces between two other characters; longer runs of
    spaces stay within one part."""

    def __init__(self, model: bytes) -> None:
        import sentencepiece

        self.memory = WordMemory(self._learn)
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        if any("▁" in piece.lstrip("▁") for piece in self.pieces):
            raise ValueError("this model has pieces that reach across words")

    def split(self, text: bytes) -> list[bytes]:
        if SPACE_MARK in text:  # the library reads it as a space
            return [text]
        if b"  " in text or text[:1] == b" " or text[-1:] == b" ":
            return _INNER_SPACE.split(text)
        return text.split(b" ")

    def encode_words(self, words: list[str]) -> list[list[int]]:
        return self.processor.encode(words, num_threads=1)

    def _learn(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        found = self.encode_words([word.decode() for word in words])
        return zip(words, (array("I", ids).tobytes() for ids in found))

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit numbers."""
        split = [self.split(text) for text in texts]
        known = self.memory.holding(set().union(*split))
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), dtype="<u4") for words in split]


def stretches(values: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Stretches of ``values`` in a row: for each, where it begins and its size."""
    ends = np.cumsum(size)
    return values[np.repeat(first - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]


class PartMemory:
    """Ids of the parts met lately, by the parts' hashes, in arrays.

    ``learn`` gives the ids of new parts. Once many parts have been met, the others are
    let go, as in :class:`WordMemory`."""

    def __init__(self, learn: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> None:
        self.learn = learn
        self.hashes, self.ids = np.empty(0, np.uint64), np.empty(0, np.uint32)
        self.first, self.size, self.met = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)

    def _keep(self, some: np.ndarray) -> None:
        self.hashes, self.first, self.size, self.met = (x[some] for x in (self.hashes, self.first, self.size, self.met))

    def places(self, hashes: np.ndarray, letters: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``ids`` those of each part begin, and how many it has. The parts are
        different ones, each from ``start`` to ``end`` in ``letters``."""
        if np.count_nonzero(self.met) > MOST_PARTS:
            self._keep(self.met)
            self.ids = stretches(self.ids, self.first, self.size)
            self.first, self.met = np.cumsum(self.size) - self.size, np.zeros(len(self.size), bool)
        at = np.searchsorted(self.hashes, hashes)
        new = np.append(self.hashes, np.uint64(0))[at] != hashes
        new |= at == len(self.hashes)
        if new.any():
            ids, size = self.learn(letters, start[new], end[new])
            self.first = np.append(self.first, len(self.ids) + np.cumsum(size) - size)
            self.hashes, self.ids, self.size = np.append(self.hashes, hashes[new]), np.append(self.ids, ids), np.append(self.size, size)
            self.met = np.append(self.met, np.ones(len(size), bool))
            self._keep(np.argsort(self.hashes))
            at = np.searchsorted(self.hashes, hashes)
        self.met[at] = True
        return self.first[at], self.size[at]


#: The pattern that :func:`latin_parts` splits by.
_LATIN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def latin_parts(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each part of lower-case Latin-1 text starts and ends: a run of letters, one
    digit, a run of other marks, or an English ending such as 's. The text ends in a newline."""
    kinds = _LATIN_KINDS[letters]
    start = np.flatnonzero((np.diff(kinds, prepend=0) != 0) | (kinds == 2))
    end = np.append(start[1:], len(letters))[: len(start)]
    mark = np.flatnonzero((letters[start] == ord("'")) & (end - start == 1))
    mark = mark[kinds[end[mark]] == 1]  # a letter follows, so a run of letters is the next part
    one, two = letters[start[mark] + 1], letters[start[mark] + 2]
    short = np.isin(one, np.frombuffer(b"stmd", np.uint8))
    long = (two == ord("e")) & ((one == ord("r")) | (one == ord("v"))) | (one == ord("l")) & (two == ord("l"))
    size = np.where(short, 2, np.where(long, 3, 1))
    end[mark] = start[mark + 1] = start[mark] + size
    some = (kinds[start] != 0) & (start < end)
    return start[some], end[some]


class WordVocabulary:
    """A tokenizers JSON file of byte-level BPE with word ends: it lowers case, drops
    white space and splits words by a pattern.

    The merge rules are a small part of the library's work on a text. So words of
    Latin letters are lowered and split here, and each different part goes through
    the merge rules once. Other words go through the library as a whole.

    Texts in Latin-1, where a character is one byte, are split many at once in arrays."""

    def __init__(self, definition: bytes) -> None:
        import tokenizers

        self.tokenizer = tokenizers.Tokenizer.from_buffer(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        kinds = json.loads(definition)
        steps = [x["type"] for x in kinds["normalizer"]["normalizers"] + kinds["pre_tokenizer"]["pretokenizers"]]
        if steps != ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"] or not kinds["model"]["end_of_word_suffix"]:
            raise ValueError("this tokenizer treats words in another way")
        # Latin letters and general punctuation: they have no other form under NFC, and lower case by themselves.
        usual = [*range(0x250), *range(0x2010, 0x2028), *range(0x2030, 0x205F)]
        pattern = kinds["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        pattern = pattern.replace(r"\s", r"\t-\r \x85\xa0")
        for kind in "LN":  # spelled out, as the standard library's patterns have other classes
            characters = "".join(re.escape(chr(code)) for code in usual if unicodedata.category(chr(code))[0] == kind)
            pattern = pattern.replace(rf"\p{{{kind}}}", characters)
        self.pattern = re.compile(pattern)
        others = r"[^\x00-\u024f\u2010-\u2027\u2030-\u205e]"
        self.unusual = re.compile("|".join([others, *(re.escape(token["content"]) for token in kinds["added_tokens"])]))
        self.merges = tokenizers.Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = tokenizers.pre_tokenizers.WhitespaceSplit()
        suffix = kinds["model"]["end_of_word_suffix"]
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.ends[[i for token, i in kinds["model"]["vocab"].items() if token.endswith(suffix)]] = True
        self.memory = WordMemory(self._learn)
        self.added = [token["content"].encode() for token in kinds["added_tokens"]]
        self.parts = PartMemory(self._learn_latin)
        self.arrays = _LATIN_PATTERN == kinds["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit numbers."""
        latin = [self._latin(text) for text in texts]
        split = [self._split(text) for text, own in zip(texts, latin) if own is None]
        known = self.memory.holding(set().union(*split))
        others = (np.frombuffer(b"".join(map(known.__getitem__, parts)), dtype="<u4") for parts in split)
        arrays = iter(self._encode_latin([own for own in latin if own is not None]))
        return [next(others if own is None else arrays) for own in latin]

    def _latin(self, text: bytes) -> bytes | None:
        """A text in Latin-1, if it can be written so and holds none of the added tokens."""
        if not self.arrays or any(token in text for token in self.added):
            return None
        try:
            return text if text.isascii() else text.decode().encode("latin-1")
        except UnicodeEncodeError:
            return None

    def _encode_latin(self, texts: list[bytes]) -> list[np.ndarray]:
        letters = _LATIN_LOWER[np.frombuffer(b"\n".join([*texts, b""]), np.uint8)]
        start, end = latin_parts(letters)
        found = pa.array(word_hashes(letters, start, end)).dictionary_encode()
        part, example = found.indices.to_numpy(), np.empty(len(found.dictionary), np.int64)
        example[part] = np.arange(len(part))
        first, size = self.parts.places(found.dictionary.to_numpy(), letters, start[example], end[example])
        size = size[part]
        ids = stretches(self.parts.ids, first[part], size)
        ends = np.append(0, np.cumsum(size))
        cuts = ends[np.searchsorted(start, np.cumsum([0, *(len(text) + 1 for text in texts)]))].tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def _learn_latin(self, letters: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of parts of ``letters`` in a row, and how many each has."""
        found = []
        for some in range(0, len(start), 1000):
            size = end[some : some + 1000] - start[some : some + 1000] + 1
            text = stretches(letters, start[some : some + 1000], size)
            text[np.cumsum(size) - 1] = 32
            found.append(self._merged(text.tobytes().decode("latin-1")))
        ids = np.concatenate(found)
        return ids, np.diff(np.flatnonzero(self.ends[ids]), prepend=-1)  # one word end for each part

    def _merged(self, parts: str) -> np.ndarray:
        """Ids of parts with spaces between them."""
        spelled = _SIGNS[np.frombuffer(parts.encode(), dtype=np.uint8)].tobytes().decode("utf-32-le")
        return np.array(self.merges.encode_batch_fast([spelled], add_special_tokens=False)[0].ids, dtype="<u4")

    def _split(self, text: bytes) -> list[str]:
        """A text's parts in order; a space marks a word that the library takes whole."""
        whole = text.decode()
        if not self.unusual.search(whole):
            return self.pattern.findall(whole.lower())
        parts = []
        for word in text.split():
            word = word.decode()
            if word.isascii() and "<" not in word or not self.unusual.search(word):
                parts += self.pattern.findall(word.lower())
            else:
                parts.append(" " + word)
        return parts

    def _learn(self, parts: list[str]) -> Iterator[tuple[str, bytes]]:
        words = [part for part in parts if part[0] == " "]
        for word, found in zip(words, self.tokenizer.encode_batch_fast([word[1:] for word in words], add_special_tokens=False)):
            yield word, np.array(found.ids, dtype="<u4").tobytes()
        rest = [part for part in parts if part[0] != " "]
        for start in range(0, len(rest), 1000):
            some = rest[start : start + 1000]
            ids = self._merged(" ".join(some))
            edges = [0, *(4 * np.flatnonzero(self.ends[ids]) + 4).tolist()]  # one word end for each part
            yield from zip(some, map(ids.tobytes().__getitem__, map(slice, edges, edges[1:])))


@once_per_stage
def pieces(model: bytes) -> PieceVocabulary:
    """One vocabulary for all tasks of a stage in a worker process."""
    return PieceVocabulary(model)


@once_per_stage
def words(definition: bytes) -> WordVocabulary:
    """One vocabulary for all tasks of a stage in a worker process."""
    return WordVocabulary(definition)
