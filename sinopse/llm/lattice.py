"""Ways to cut a text into pieces of a vocabulary, and the best of them.

A piece vocabulary gives every text a lattice: an arc for each piece at each
place where it occurs. An Aho-Corasick automaton lists the arcs in one pass."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sinopse.llm.texts import once_per_stage, runs, texts_of, tokenizer_file
from sinopse.llm.vocabulary import PieceVocabulary

#: Boundaries between two looks for one that all open paths share.
LOOK_EVERY = 512
#: Words up to this length are encoded many at once.
SHORT = 48
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Lattice:
    """Arcs of texts under a vocabulary: (end, (length, score, id)) by rising end.

    Every character of a piece has an arc of its own, at the unknown score if it
    is no piece. Characters of no piece at all part the text, and are spelled in
    bytes."""

    def __init__(self, pieces: Iterable[tuple[str, float, int]], unknown: tuple[float, int]) -> None:
        known = {piece: (len(piece), score, id_) for piece, score, id_ in pieces}
        for character in set("".join(known)) - known.keys():
            known[character] = (1, *unknown)
        self.characters = {piece for piece in known if len(piece) == 1}
        self.known = re.compile(f"([{''.join(map(re.escape, sorted(self.characters)))}]+)")
        self.longest = max(map(len, known))
        self.automaton = ahocorasick.Automaton()
        for piece, arc in known.items():
            self.automaton.add_word(piece, arc)
        self.automaton.make_automaton()

    def parts(self, text: str) -> Iterator[tuple[str, bool]]:
        """Runs of known characters, and of others, in order; true for known ones."""
        for i, part in enumerate(self.known.split(text)):
            if part:
                yield part, i % 2 == 1

    def best_path(self, text: str) -> Iterator[int]:
        """Ids of the cut with the highest total score, the longest piece first among equals.

        Only boundaries within the longest piece's reach can begin a new arc.
        When the paths behind all of them meet in one boundary, the ids up to it
        are final: they are given out and forgotten, so memory doesn't grow with
        the text."""
        scores, steps, offset, look = [0.0], [(0, 0)], 0, LOOK_EVERY
        for end, (length, score, id_) in self.automaton.iter(text):
            at = end + 1 - offset
            if at == len(scores):
                if at > look:
                    met = self._meeting(steps)
                    yield from self._ids(steps, met)
                    scores, steps, offset, at = scores[met:], [(0, 0), *steps[met + 1 :]], offset + met, at - met
                    look = at + LOOK_EVERY
                scores.append(scores[at - length] + score)
                steps.append((length, id_))
            elif (total := scores[at - length] + score) > scores[at]:
                scores[at] = total
                steps[at] = (length, id_)
        yield from self._ids(steps, len(steps) - 1)

    def _meeting(self, steps: list[tuple[int, int]]) -> int:
        """The last boundary that the paths of all open boundaries share."""
        open_ = set(range(max(0, len(steps) - self.longest), len(steps)))
        while len(open_) > 1:
            last = max(open_)
            open_.remove(last)
            open_.add(last - steps[last][0])
        return open_.pop()

    @staticmethod
    def _ids(steps: list[tuple[int, int]], at: int) -> list[int]:
        ids = []
        while at:
            length, id_ = steps[at]
            ids.append(id_)
            at -= length
        return ids[::-1]


class ShortPaths:
    """Best paths of many short words at once, as :meth:`Lattice.best_path` finds them.

    Words of one length are the rows of a matrix. Each step looks at all pieces of one
    length that end at one boundary, in all rows."""

    def __init__(self, lattice: Lattice) -> None:
        self.longest = lattice.longest
        pieces = [(piece, *lattice.automaton.get(piece)[1:]) for piece in lattice.automaton]
        hashes = np.array([self._hash(piece) for piece, *_ in pieces], dtype=np.uint64)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        if (self.hashes[1:] == self.hashes[:-1]).any():
            raise ValueError("two pieces have the same hash")
        self.scores, self.ids = (np.array([piece[k] for piece in pieces])[order] for k in (1, 2))
        self.maybe = np.zeros(1 << 20, dtype=bool)  # rules out most stretches that are no piece
        self.maybe[self.hashes >> np.uint64(44)] = True

    @staticmethod
    def _hash(piece: str) -> np.uint64:
        value = np.zeros(1, dtype=np.uint64)
        for character in piece:
            value = (value + np.uint64(ord(character))) * _FACTOR
        return value[0]

    def best_paths(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each row's pieces, joined, and how many each row has. ``codes`` has a word's characters in each row."""
        n, size = codes.shape
        value, arcs = np.zeros((n, size + 1), dtype=np.uint64), []
        for length in range(1, min(self.longest, size) + 1):
            value = (value[:, :-1] + codes[:, length - 1 :]) * _FACTOR
            row, start = np.nonzero(self.maybe[value >> np.uint64(44)])
            found = value[row, start]
            at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
            same = self.hashes[at] == found
            row, start, at = row[same], start[same], at[same]
            score = np.full(value.shape, -np.inf)
            score[row, start] = self.scores[at]
            piece = np.zeros(value.shape, dtype=np.int32)
            piece[row, start] = self.ids[at]
            arcs.append((score, piece))
        best, steps, ids = np.zeros((size + 1, n)), np.zeros((size + 1, n), dtype=np.int64), np.zeros((size + 1, n), dtype=np.int32)
        for end in range(1, size + 1):
            best[end] = -np.inf
            for length in range(min(end, len(arcs)), 0, -1):
                score, piece = (x[:, end - length] for x in arcs[length - 1])
                total = best[end - length] + score
                better = total > best[end]
                best[end][better], steps[end][better], ids[end][better] = total[better], length, piece[better]
        every, at, path = np.arange(n), np.full(n, size), []
        while at.any():  # a path's start is reached by steps of no length
            path.append(np.where(at > 0, ids[at, every], -1))
            at = at - steps[at, every]
        path = np.array(path[::-1]).T
        return path[path >= 0], (path >= 0).sum(axis=1)


class BestPieces(PieceVocabulary):
    """Encodes by the best path through the lattice, under the vocabulary's own scores,
    as the SentencePiece library does for a unigram model."""

    def __init__(self, model: bytes) -> None:
        super().__init__(model)
        library = self.processor
        normal = [i for i in range(len(self.pieces)) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))]
        scores = {i: library.get_score(i) for i in normal}
        self.unknown = library.unk_id()
        unknown = (min(scores.values()) - 10.0, self.unknown)
        self.lattice = Lattice(((self.pieces[i], scores[i], i) for i in normal), unknown)
        self.short = ShortPaths(self.lattice)
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in range(len(self.pieces)) if library.is_byte(i)}
        spelled = {i: bytes([code]) for code, i in self.bytes.items()}
        self.spelling = [spelled.get(i, b"" if library.is_control(i) else p.replace("▁", " ").encode()) for i, p in enumerate(self.pieces)]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of each word. Characters of no piece are spelled in bytes and part the word;
        each different part between them is encoded once."""
        characters, known = self.lattice.characters, {}
        split = []
        for word in words:
            word = "▁" + word.replace(" ", "▁") if word else ""
            parts = [(word, True)] if characters.issuperset(word) else list(self.lattice.parts(word))
            known.update((part, None) for part, ordinary in parts if ordinary)
            split.append(parts)
        self._find_paths(known)
        return [known[parts[0][0]] if len(parts) == 1 and parts[0][1] else [id_ for part in parts for id_ in (known[part[0]] if part[1] else self._spelled(part[0]))] for parts in split]

    def _find_paths(self, known: dict[str, list[int] | None]) -> None:
        by_length = defaultdict(list)
        for part in known:
            by_length[len(part) if len(part) <= SHORT else 0].append(part)
        for part in by_length.pop(0, []):
            known[part] = list(self.lattice.best_path(part))
        for length, parts in by_length.items():
            for start in range(0, len(parts), 10_000):
                some = parts[start : start + 10_000]
                codes = np.frombuffer("".join(some).encode("utf-32-le"), dtype="<u4").reshape(-1, length).astype(np.uint64)
                ids, counts = self.short.best_paths(codes)
                ids, ends = ids.tolist(), np.cumsum(counts).tolist()
                known.update((part, ids[a:b]) for part, a, b in zip(some, [0, *ends], ends))

    def _spelled(self, part: str) -> list[int]:
        return [self.bytes.get(code, self.unknown) for code in part.encode()]

    def spell(self, ids: np.ndarray) -> bytes:
        """The text that ids stand for, in UTF-8."""
        return b"".join(map(self.spelling.__getitem__, ids.tolist())).removeprefix(b" ")


@once_per_stage
def best_pieces(model: bytes) -> BestPieces:
    """One encoder for all tasks of a stage in a worker process."""
    return BestPieces(model)


def _lists(ids: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *ids]).astype(np.int32)))


def encoder(model: bytes):
    """A column function: text to a struct of its piece ids, and same_text, whether they
    decode to the same text. A null or empty text has no ids."""

    @F.arrow_udf("struct<ids: array<int>, same_text: boolean>")
    def encode(text: pa.Array) -> pa.Array:
        ids, same = [], []
        for run in runs(texts_of(text), 3_000_000):
            found = best_pieces(model).encode(run)
            same += [best_pieces(model).spell(own) == one for own, one in zip(found, run)]
            ids += found
        return pa.StructArray.from_arrays([_lists(ids), pa.array(same, pa.bool_())], names=["ids", "same_text"])

    return encode


def decoder(model: bytes):
    """A column function: piece ids to text; null ids give null."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        flat, ends = ids.flatten().to_numpy(), np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()]).tolist()
        texts = [best_pieces(model).spell(flat[start:end]).decode(errors="replace") for start, end in pairwise(ends)]
        return pa.array(texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False))

    return decode


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ids, n_tokens, and whether the ids decode to the same text, for every row.

    Null texts count as empty, with no ids. Texts that hold the vocabulary's
    mark for a space come back with a space instead, so same_text is false."""
    encoded = docs.select("doc_id", encoder(model)("text").alias("found"))
    return encoded.select("doc_id", "found.ids", F.size("found.ids").alias("n_tokens"), "found.same_text")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every text of the table ``documents``, decoded again as a check."""
    return encode_pieces(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("piece_bpe_32k.model"))
