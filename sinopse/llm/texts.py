"""Whole texts inside Arrow tasks, and the tokenizer files they are read with.

Texts are handled as UTF-8 bytes: `bytes.split()` splits at ASCII white space
only (space and 0x09-0x0D) and `bytes.lower()` lowers A-Z only, so the same
words come out whatever the locale or Unicode version."""

from __future__ import annotations

import gc
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sinopse.session import checkpoint_root, work_dir


_made: list[Callable] = []
_stage: int | None = None


def once_per_stage(make: Callable) -> Callable:
    """``make`` with its last results remembered for all tasks of a stage in a worker process.

    Workers go on to other stages, and what these don't need would stay in memory."""
    remembered = lru_cache(maxsize=2)(make)
    _made.append(remembered)
    return remembered


def forget_earlier_stages() -> None:
    """Let go of what the tasks of other stages have remembered in this process, and of
    the room that Arrow keeps for later."""
    global _stage
    context = TaskContext.get()
    if context is not None and context.stageId() != _stage:
        _stage = context.stageId()
        for remembered in _made:
            remembered.cache_clear()
        gc.collect()  # a vocabulary and its memory refer to each other
    pa.default_memory_pool().release_unused()


def texts_of(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of every text; a null counts as an empty text."""
    forget_earlier_stages()
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def runs(texts: list[bytes], most_bytes: int = 1_000_000, least: int = 1) -> Iterator[list[bytes]]:
    """Consecutive texts in runs of about ``most_bytes``, so that what is made
    of a run's words stays small. A longer text is a run of its own, and each
    counts as ``least`` bytes at least."""
    run, size = [], 0
    for text in texts:
        own = max(len(text), least)
        if run and size + own > most_bytes:
            yield run
            run, size = [], 0
        run.append(text)
        size += own
    if run:
        yield run


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content, read once where the job is planned and sent
    along with the tasks, so executors need no copy. The folder defaults to the
    one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def id_remainder(doc_id: str | Column, divisor: int) -> Column:
    """crc32 of an id written as text, modulo ``divisor``: a fixed fold for
    every document. A null id counts as empty text."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % divisor


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so a lost
    executor costs a read and not the work behind it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """As :func:`kept`, but packed: for rows with texts, which take much room."""
    path = work_dir(df.sparkSession, "llm", "rows")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
