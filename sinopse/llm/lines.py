"""Lines repeated across documents, exactly or with a few words changed.

Lines within one word edit (a word put in, left out or replaced) become equal when a
word is deleted from one or both. So each line gives out hashed variants of itself with
one word left out, and lines with a variant in common are compared word by word. Most
lines have no partner: one edit leaves the first or the last half of a line alone, so
only lines that share a half with another give out variants.

A long line may differ in more words, one for about every eighteen. Its variants with all
of them left out are too many to list. But however they fall, a run of at least
seventeen words is left between them, so a long line gives out short runs, chosen by their
hash so that any seventeen words hold one that both lines chose. Lines without a run in
common with another have no partner.

The others can share a common phrase with very many lines. So each gives out its rarest
words and runs, up to where the allowed edits can't reach them all. Whichever of two lines
within reach stops at the more common one, the other has all that is left of it up to there:
they have one in common, and it is a rare one if they have any.

The earliest line of those within reach stays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from sinopse.llm.texts import forget_earlier_stages, kept, texts_of, written

#: Shorter lines are left alone: a few common words meet by chance.
LEAST_WORDS = 3
#: Lines from here on are also compared with one word edited: that still leaves a line nine tenths the same.
LEAST_WORDS_EDITED = 10
#: Words in a run that a long line gives out, and in a stretch that always holds one.
RUN, STRETCH = 6, 17
#: Lines from here on may have two words edited or more.
LONG = 2 * (STRETCH + 1) + STRETCH
#: How common words and runs are is told from about so many lines. It only decides which are
#: compared by first; no line is left out for it.
TOLD_FROM = 50_000
#: Texts are taken apart in pieces of about so many bytes.
PIECE = 2_000_000
_EDGES = b".,;:!?\"'()[]{}<>*#-_"
#: For each byte: A-Z lowered; and whether it is white space (0), a mark left out at a word's edges (1) or neither (2).
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_KINDS = np.array([0 if byte in b" \t\n\v\f\r" else 1 if byte in _EDGES else 2 for byte in range(256)], np.uint8)
#: Words with more bytes are hashed one by one; and masks for the first 0 to 8 bytes of a number.
_LONG_WORD = 64
_FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: Documents that take part in a join are told apart from the rest by so many bits, in groups of 32,768.
_BITS, _GROUP = 1 << 24, 1 << 15


def line_words(line: bytes) -> list[bytes]:
    """Words of a line as they are compared: A-Z lowered, marks at their edges left out."""
    return [word for word in (word.strip(_EDGES) for word in line.lower().split()) if word]


def edits_allowed(words: int) -> int:
    """Edited words up to which a line of so many words counts as repeated."""
    return max(1, (words - STRETCH) // (STRETCH + 1)) if words >= LEAST_WORDS_EDITED else 0


def _mixed(x: np.ndarray, factor: int) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(factor)
    return x ^ (x >> np.uint64(29))


def _word_places(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends, marks at its edges left out. The text ends in a space or newline."""
    kinds = _KINDS[letters]
    change = np.flatnonzero(np.diff(kinds == 2, prepend=False))
    start, end = change[::2], change[1::2]  # of stretches without marks and spaces
    spaces = np.searchsorted(np.flatnonzero(kinds == 0), start)
    new = np.diff(spaces, prepend=-1) != 0  # else only marks stand between this stretch and the last
    return start[new], end[np.append(new[1:], True)] if len(end) else end


def word_hashes(letters: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each word, from eight of its bytes at a time."""
    size = end - start
    hashes = size.astype(np.uint64) * _BASE
    eights = np.lib.stride_tricks.sliding_window_view(np.append(letters, np.zeros(8, np.uint8)), 8)
    for at in range(0, _LONG_WORD, 8):
        more = np.flatnonzero((size > at) & (size <= _LONG_WORD)) if at else np.flatnonzero(size <= _LONG_WORD)
        if not len(more):
            break
        eight = eights[start[more] + at].view("<u8").ravel() & _FIRST[np.minimum(size[more] - at, 8)]
        hashes[more] = _mixed(hashes[more] ^ eight, 0xBF58476D1CE4E5B9) + _BASE
    for i in np.flatnonzero(size > _LONG_WORD).tolist():
        hashes[i] = xxhash.xxh64_intdigest(letters[start[i] : end[i]])
    return hashes


class Lines:
    """The lines of many texts at once: a hash for each word, and where each line's begin."""

    def __init__(self, texts: pa.Array) -> None:
        ended = pc.binary_join_element_wise(texts, "", "\n").cast(pa.large_string())  # every line ends in a newline now
        _, offsets, letters = ended.buffers()
        letters = _LOWER[np.frombuffer(letters, np.uint8, len(letters))] if letters else np.empty(0, np.uint8)
        breaks = np.flatnonzero(letters == 10)
        sizes = np.diff(np.searchsorted(breaks, np.frombuffer(offsets, np.int64, len(ended) + 1)))
        self.text = np.repeat(np.arange(len(sizes)), sizes)
        self.number = np.arange(len(self.text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        start, end = _word_places(letters)
        self.words = word_hashes(letters, start, end)
        line = np.searchsorted(breaks, start)
        self.size = np.bincount(line, minlength=len(self.text))
        self.start = np.cumsum(self.size) - self.size
        self.place = np.arange(len(line)) - self.start[line]
        self.left = self.size[line] - self.place

    def _sums(self, factor: int, from_end: bool = False) -> np.ndarray:
        """Running sums from which any stretch at a line's start (or end) gets its hash."""
        place = (self.left if from_end else self.place).astype(np.uint64)
        return np.concatenate((np.zeros(1, np.uint64), np.cumsum(_mixed(self.words + place * _BASE, factor))))

    def hashes(self, factor: int = 0xBF58476D1CE4E5B9) -> np.ndarray:
        """A hash of each line's words."""
        sums = self._sums(factor)
        return sums[self.start + self.size] - sums[self.start]

    def halves(self, some: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """(lines, keys, whether it is the first half) for the halves of ``some`` lines.

        A partner may be a word shorter or longer, hence halves of two lengths for
        lines with an even number of words. Halves of one side and length compare."""
        for head in (True, False):
            sums = self._sums(0x94D049BB133111EB, not head)
            for shorter in (0, 1):
                lines = some if not shorter else some[self.size[some] % 2 == 0]
                n = (self.size[lines] - shorter) // 2
                start = self.start[lines] + (0 if head else self.size[lines] - n)
                yield lines, _mixed(sums[start + n] - sums[start] + (2 * n + head).astype(np.uint64) * _BASE, 0xD6E8FEB86659FD93), head

    def all_runs(self, words: np.ndarray) -> np.ndarray:
        """A hash of the run of words that begins at each of ``words``."""
        padded = np.concatenate((words, np.zeros(STRETCH, np.uint64)))
        shifts = np.arange(RUN, dtype=np.uint64) * _BASE
        return sum((_mixed(padded[i : i + len(words)] + shift, 0xBF58476D1CE4E5B9) for i, shift in enumerate(shifts)), np.zeros(len(words), np.uint64)) | np.uint64(1)

    def signatures(self) -> np.ndarray:
        """256 bits for each line: a word turns one of them over, so an edit changes two at most."""
        bits = np.uint64(1) << (self.words >> np.uint64(8) & np.uint64(63))
        part, some = self.words & np.uint64(3), np.flatnonzero(self.size)
        out = np.zeros((4, len(self.size)), np.uint64)
        for i in range(4 if len(some) else 0):
            out[i, some] = np.bitwise_xor.reduceat(np.where(part == i, bits, np.uint64(0)), self.start[some])
        return out

    def runs(self, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(lines, keys) of the runs that ``some`` lines give out: those with the smallest
        hash in a stretch."""
        chosen = np.zeros(len(self.size), dtype=bool)
        chosen[some] = True
        inside = np.repeat(chosen, self.size)
        words, left, line = self.words[inside], self.left[inside], np.repeat(np.arange(len(self.size)), self.size)[inside]
        run = self.all_runs(words)
        wide, lowest = STRETCH - RUN + 1, run.copy()
        for i in range(1, wide):  # smallest run that begins in the stretch from here on
            np.minimum(lowest[:-i], run[i:], out=lowest[:-i])
        lowest[left < STRETCH] = 0
        highest = lowest.copy()
        for i in range(1, wide):  # over all stretches that hold this run
            np.maximum(highest[i:], lowest[:-i], out=highest[i:])
        found = np.flatnonzero((highest == run) & (left >= RUN))
        found = found[np.lexsort((run[found], line[found]))]
        new = (np.diff(line[found], prepend=-1) != 0) | (np.diff(run[found], prepend=0) != 0)  # a line can repeat a run
        return line[found[new]], run[found[new]]


def _pieces(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows in pieces of bounded size; a longer text is a piece of its own."""
    for batch in batches:
        forget_earlier_stages()
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = [0, *(np.flatnonzero(np.diff(ends // PIECE)) + 1).tolist(), len(ends)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if a < b)


def _batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    arrays = [x if isinstance(x, pa.Array) else pa.array(x.view(np.int64) if x.dtype == np.uint64 else x) for x in columns.values()]
    return pa.RecordBatch.from_arrays(arrays, names=list(columns))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashed parts of lines: halves (kind 0 and 1), runs of long lines (kind 2) and whole
    lines (kind 3). mark tells lines apart, and place (a hash of the text) goes with whole lines.

    Of equal lines in one piece only the earliest gives out parts. The rest are known to
    be repeated (kind 4) and get a key of their own, so copies don't crowd a key."""
    for piece in _pieces(batches):
        lines = Lines(pc.fill_null(piece.column("text"), ""))
        some = np.flatnonzero(lines.size >= LEAST_WORDS)
        doc_id, place = (piece.column(k).to_numpy()[lines.text] for k in ("doc_id", "place"))
        number, whole = lines.number, lines.hashes()
        order = some[np.lexsort((number[some], place[some], doc_id[some], whole[some]))]
        new = np.diff(whole[order], prepend=~whole[order[:1]]) != 0
        first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        known = (doc_id[order] != doc_id[first]) | (place[order] != place[first]) | (number[order] != number[first])
        first, alike, known = order[new], order[~new & ~known], order[known]
        size = lines.size[first]
        found = [(at, key, np.full(len(at), head, np.int8)) for at, key, head in lines.halves(first[(size >= LEAST_WORDS_EDITED) & (size <= LONG)])]
        at, key = lines.runs(first[size >= LONG])
        found += [(at, key, np.full(len(at), 2, np.int8)), (known, _mixed(place[known].view(np.uint64) + number[known].astype(np.uint64) * _BASE, 0xD6E8FEB86659FD93), np.full(len(known), 4, np.int8))]
        found += [(at, whole[at], np.full(len(at), 3, np.int8)) for at in (first, alike)]
        at, key, kind = map(np.concatenate, zip(*found))
        key = _mixed(key + kind.astype(np.uint64) * _BASE, 0x94D049BB133111EB)  # parts of different kinds never meet
        mark = np.where(kind == 3, lines.hashes(0xD6E8FEB86659FD93)[at], whole[at])
        yield _batch(key=key, kind=kind, mark=mark, doc_id=doc_id[at], place=np.where(kind >= 3, place[at], 0), line=number[at].astype(np.int32))


def _wanted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of the lines that are asked for by number and hash."""
    names = ["doc_id", "place", "line", "head", "tail", "long", "words"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.bool_(), pa.bool_(), pa.binary()]
    for batch in _pieces(batches):
        rows, marks = [], []
        for doc_id, place, text, wanted in zip(*(batch.column(k).to_pylist() for k in ("doc_id", "place")), texts_of(batch.column("text")), batch.column("wanted").to_pylist()):
            own = text.split(b"\n")
            for want in wanted:
                if want["line"] < len(own):
                    rows.append((doc_id, place, want["line"], want["head"], want["tail"], want["long"], own[want["line"]]))
                    marks.append(want["mark"])
        found = Lines(pa.array([row[-1] for row in rows], pa.binary()).cast(pa.string())).hashes().view(np.int64).tolist()
        rows = [(*row[:-1], b" ".join(line_words(row[-1]))) for row, mark, own in zip(rows, marks, found) if mark == own]  # else another row has the same id
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 7, types)], names=names)


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashed keys of each line: whole (role 0), with one word left out (role 1), and
    with one word left out at its place (role 2).

    Lines with a key of role 2 in common differ by one replaced word. A key that
    is one line's whole and another's role 1 tells of one word put in."""
    for batch in batches:
        rows = [batch.column(name).to_pylist() for name in ("words", "head", "tail")]
        index, keys, roles = [], [], []
        for at, (words, head, tail) in enumerate(zip(*rows)):
            hashes = np.array([xxhash.xxh64_intdigest(word) for word in words.split(b" ")], dtype=np.uint64)
            n = len(hashes)
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * np.cumprod(np.full(n, _BASE)))))
            left_out = sums[:-1] + (sums[-1] - sums[1:]) * _BACK
            place = np.arange(n, dtype=np.uint64)
            half = (n - 1) // 2
            need = (place >= half if head else np.zeros(n, bool)) | (place < n - half if tail else np.zeros(n, bool))
            left_out, place = left_out[need], place[need]
            some = [sums[-1:], np.unique(left_out), (left_out ^ (place + np.uint64(1)) * _BASE) * _BASE]
            keys += some
            roles += [np.full(len(x), role, np.int8) for role, x in enumerate(some)]
            index.append(np.full(sum(map(len, some)), at))
        take = pa.array(np.concatenate([np.empty(0, np.int64), *index]).astype(np.int64))
        columns = [batch.column(name).take(take) for name in ("doc_id", "place", "line", "number")]
        columns += [pa.array(np.concatenate([np.empty(0, np.uint64), *keys]).view(np.int64)), pa.array(np.concatenate([np.empty(0, np.int8), *roles]))]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "place", "line", "number", "key", "role"])


def _words_and_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word and run of the lines occurs, if more than once in a piece."""
    for batch in _pieces(batches, "words"):
        lines = Lines(batch.column("words").cast(pa.string()))
        found, n = np.unique(np.concatenate((lines.words, lines.all_runs(lines.words)[lines.left >= RUN])), return_counts=True)
        yield _batch(key=found[n > 1], n=n[n > 1])


def rarest(ranks: np.ndarray, most: int) -> np.ndarray:
    """The lowest of a line's ``ranks``, up to where ``most`` edits can't reach them all.

    ``ranks`` has those of all words, then those of all runs. An edit reaches whatever lies
    across one word, so it takes one more than ``most`` that lie side by side."""
    words = (len(ranks) + RUN - 1) // 2
    order = np.argsort(ranks)
    taken, left = 0, most + 1
    for at, i in enumerate(order.tolist()):
        spot = 1 << i if i < words else (1 << RUN) - 1 << i - words
        if not taken & spot:
            taken |= spot
            left -= 1
            if not left:
                break
    return np.unique(ranks[order[: at + 1]])


def _told(lines: DataFrame) -> DataFrame:
    """``lines`` with what they are compared by: keys (their rarest words and runs), size, most
    (edits allowed) and their signature, but without the words."""
    step = max(1, lines.count() // TOLD_FROM)
    common = lines.filter(F.pmod(F.xxhash64("doc_id", "line"), F.lit(step)) == 0).select("words").mapInArrow(_words_and_runs, "key long, n long")
    common = common.groupBy("key").agg(F.sum("n").alias("n")).filter("n > 2").toArrow()
    known, times = np.append(common["key"].to_numpy().view(np.uint64), np.uint64(0)), np.append(common["n"].to_numpy(), 0)
    order = np.argsort(known)
    known, times = known[order], np.minimum(times[order], (1 << 15) - 1).astype(np.uint64)

    def ranks(hashes: np.ndarray) -> np.ndarray:  # rare before common, then by hash
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        return np.where(known[at] == hashes, times[at], np.uint64(0)) << np.uint64(48) | hashes >> np.uint64(16)

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches, "words"):
            lines = Lines(batch.column("words").cast(pa.string()))
            words, runs = ranks(lines.words), ranks(lines.all_runs(lines.words))
            most = [edits_allowed(n) for n in lines.size.tolist()]
            keys = [rarest(np.concatenate((words[a : a + n], runs[a : a + n - RUN + 1])), k) for a, n, k in zip(lines.start.tolist(), lines.size.tolist(), most)]
            keys = pa.ListArray.from_arrays(np.cumsum([0, *map(len, keys)]).astype(np.int32), np.concatenate([np.empty(0, np.uint64), *keys]).view(np.int64))
            columns = {name: batch.column(name) for name in ("doc_id", "place", "line", "number")}
            yield _batch(**columns, size=lines.size.astype(np.int32), most=np.array(most, np.int32), **{f"bits{i}": bits for i, bits in enumerate(lines.signatures())}, keys=keys)

    return lines.mapInArrow(told, "doc_id long, place long, line int, number long, size int, most int, bits0 long, bits1 long, bits2 long, bits3 long, keys array<long>")


def _within_reach(one: str, other: str) -> Column:
    """Whether ``other`` is earlier than ``one`` and their signatures allow that they are near."""
    differ = sum((F.bit_count(F.col(f"{one}.bits{i}").bitwiseXOR(F.col(f"{other}.bits{i}"))) for i in range(4)), F.lit(0))
    earlier = F.struct(*(f"{other}.{k}" for k in ("doc_id", "place", "line"))) < F.struct(*(f"{one}.{k}" for k in ("doc_id", "place", "line")))
    # A word put in or left out changes one bit, so lines of different sizes have fewer to change.
    return earlier & (differ <= 2 * F.least(f"{one}.most", f"{other}.most") - F.abs(F.col(f"{one}.size") - F.col(f"{other}.size")))


def within_edits(a: list[bytes], b: list[bytes], most: int) -> bool:
    """Whether at most ``most`` words put in, left out or replaced turn ``a`` into ``b``.

    For each number of edits, how far both lines can be matched is kept for every
    difference of places, so equal stretches are walked once or a few times."""
    n, m = len(a), len(b)
    reached = {}
    for edits in range(most + 1):
        now = {}
        for shift in range(-edits, edits + 1):  # place in b less place in a
            i = max(reached.get(shift, -2) + 1, reached.get(shift - 1, -2), reached.get(shift + 1, -2) + 1) if edits else 0
            if i < 0:
                continue
            i = min(i, n, m - shift)
            while i < n and i + shift < m and a[i] == b[i + shift]:
                i += 1
            if i == n and i + shift == m:
                return True
            now[shift] = i
        reached = now
    return False


@F.arrow_udf(BooleanType())
def _close(a: pa.Array, b: pa.Array) -> pa.Array:
    def close(x: list[bytes], y: list[bytes]) -> bool:
        most = edits_allowed(min(len(x), len(y)))
        return len(set(x).difference(y)) <= most and within_edits(x, y, most)

    return pa.array([close(x.split(b" "), y.split(b" ")) for x, y in zip(texts_of(a), texts_of(b))], pa.bool_())


def _among(rows: DataFrame, number: str) -> Column:
    """Whether a document's ``number``, a column, may be among those of ``rows``: two
    megabytes of bits tell. Documents that can't be needn't be sent anywhere for a join."""
    bit = F.pmod(number, F.lit(_BITS))
    groups = rows.groupBy(F.floor(bit / _GROUP).cast("int").alias("group")).agg(F.bitmap_construct_agg(bit % _GROUP).alias("bits")).collect()
    bits = np.zeros((_BITS // _GROUP, _GROUP // 8), dtype=np.uint8)
    for row in groups:
        bits[row.group] = np.frombuffer(row.bits, np.uint8)
    flat = bits.ravel()

    @F.arrow_udf(BooleanType())
    def test(numbers: pa.Array) -> pa.Array:
        at = numbers.to_numpy() % _BITS
        return pa.array((flat[at // 8] >> (at % 8).astype(np.uint8)) & 1 == 1)

    return test(number)


def _near_lines(docs: DataFrame, shared: DataFrame, repeated: DataFrame) -> DataFrame:
    """doc_id, place and line of lines that have an earlier line within the edits allowed.

    ``shared`` has the parts that different lines have in common, and ``repeated`` the lines
    that equal an earlier one: whatever is near them is near that one too."""
    shared = written(shared.groupBy("doc_id", "line", "mark").agg(*(F.bool_or(F.col("kind") == kind).alias(name) for kind, name in ((1, "head"), (0, "tail"), (2, "long")))))
    wanted = shared.groupBy("doc_id").agg(F.collect_list(F.struct("line", "mark", "head", "tail", "long")).alias("wanted"))
    texts = docs.filter(_among(shared, "doc_id")).join(wanted, "doc_id")
    words = texts.mapInArrow(_wanted_words, "doc_id long, place long, line int, head boolean, tail boolean, long boolean, words binary")
    words = written(words.withColumn("number", F.monotonically_increasing_id()))

    def compared(pairs: DataFrame) -> DataFrame:
        one, other = words.select("number", "words"), words.select(F.col("number").alias("other"), F.col("words").alias("other_words"))
        return pairs.join(one, "number").join(other, "other").select("number", _close("words", "other_words").alias("close"))

    at = F.struct("doc_id", "place", "line", "number")
    variants = words.filter("head or tail").mapInArrow(_variants, "doc_id long, place long, line int, number long, key long, role byte")
    earliest = variants.groupBy("key").agg(F.min(F.when(F.col("role") == 0, at)).alias("whole"), F.min(F.when(F.col("role") > 0, at)).alias("part"), F.count("*").alias("n")).filter("n > 1")
    partner = F.when(F.col("role") == 1, F.col("whole")).otherwise(F.col("part"))
    pairs = variants.join(earliest, "key").withColumn("other", partner).filter("struct(other.doc_id, other.place, other.line) < struct(doc_id, place, line)")
    short = compared(pairs.select("number", "other.number").toDF("number", "other").distinct()).filter("close")

    # Most long lines that have a partner are near the earliest with one of their keys; only the rest are compared with all.
    long = _told(words.filter("long")).join(repeated, ["doc_id", "place", "line"], "left_anti")
    line, key = F.struct(*(c for c in long.columns if c != "keys")), Window.partitionBy("key")
    keys = long.select(F.explode("keys").alias("key"), line.alias("one")).withColumns({"first": F.min("one").over(key), "n": F.count("*").over(key)})
    keys = written(keys.filter("n > 1"))
    first = kept(compared(keys.filter(_within_reach("one", "first")).select("one.number", F.col("first.number").alias("other")).distinct()).filter("close").select("number").distinct())
    rest = keys.filter("n > 2").withColumn("number", F.col("one.number")).join(first, "number", "left_anti")
    pairs = rest.join(keys.select("key", F.col("one").alias("other")), "key").filter(_within_reach("one", "other") & (F.col("other.number") != F.col("first.number")))
    others = compared(pairs.select("number", F.col("other.number").alias("other")).distinct()).filter("close").select("number")
    near = short.select("number").union(first).union(others).distinct()
    return words.join(near, "number", "left_semi").select("doc_id", "place", "line")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id, place and repeated: the numbers (from 0) of its lines that an earlier line
    repeats, for documents that have any.

    ``docs`` has doc_id, place (a hash of the text) and text. Earlier means a smaller
    doc_id, then place, then line number."""
    at, key = F.struct("doc_id", "place", "line"), Window.partitionBy("key")
    parts = docs.mapInArrow(_parts, "key long, kind byte, mark long, doc_id long, place long, line int")
    parts = parts.withColumns({"earliest": F.min(at).over(key), "low": F.min("mark").over(key), "high": F.max("mark").over(key)})
    whole, alike = F.col("kind") >= 3, F.col("low") == F.col("high")  # a whole line's mark is a second hash: both must be equal
    parts = written(parts.filter(F.when(whole, (F.col("kind") == 4) | alike & (F.col("earliest") < at)).otherwise(~alike)).drop("low", "high", "earliest"))
    equal = parts.filter(whole).select("doc_id", "place", "line")
    found = equal.union(_near_lines(docs, parts.filter(~whole), equal))
    return found.groupBy("doc_id", "place").agg(F.collect_set("line").alias("repeated"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with their texts freed of lines that an earlier line repeats.

    Lines of fewer than three words stay, unless the text has lost all others: what
    is left of a full copy then is an empty text. Rows without an id come first. Rows
    that share an id, or have none, are told apart by their texts; rows equal in both are
    one document delivered twice and come out alike. A null text stays null."""

    @F.arrow_udf("string")
    def without(text: pa.Array, repeated: pa.Array) -> pa.Array:
        done = [pa.array([], pa.string())]
        for piece in _pieces([pa.RecordBatch.from_arrays([text, repeated], names=["text", "repeated"])]):
            out = []
            for one, numbers in zip(piece.column("text").cast(pa.binary()).to_pylist(), piece.column("repeated").to_pylist()):
                if one is not None and numbers:
                    drop = set(numbers)
                    left = [line for i, line in enumerate(one.split(b"\n")) if i not in drop]
                    one = b"\n".join(left) if any(len(line_words(line)) >= LEAST_WORDS for line in left) else b""
                out.append(one)
            done.append(pa.array(out, pa.binary()).cast(pa.string()))
        return pa.concat_arrays(done)

    row = [F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc_id"), F.xxhash64("text").alias("place")]
    repeated = kept(repeated_lines(docs.select(*row, "text")))
    rows = docs.select(F.struct(*docs.columns).alias("document"), *row)
    touched = _among(repeated, "place")
    changed = rows.filter(touched).join(repeated, ["doc_id", "place"], "left")
    changed = changed.select(*[without("document.text", "repeated").alias(c) if c == "text" else F.col("document").getField(c).alias(c) for c in docs.columns])
    return changed.unionByName(rows.filter(~touched).select("document.*"))


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The texts of the table ``documents`` without lines that an earlier line repeats."""
    return drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
