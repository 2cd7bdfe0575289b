"""Number of tokens of every text under a sentence-piece model.

A text is cut at spaces, where tokens of such models can't cross, and every
distinct piece of a batch is encoded once.  Only the lengths leave the workers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.files import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm.ragged import sums, text_pieces

#: A space at either end of a text or beside another; the models write a space as ▁.
_RUNS = "^[ ▁]|[ ▁]$| [ ▁]|▁ "
_RUN_START = re.compile("(?<=[^ ▁]) (?=.)", re.DOTALL)
_LINE_START = re.compile("(?<=.)(?=\n)", re.DOTALL)


def cut_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts at the first space of each run and leave that space out.

    Returns the pieces and the offsets of each text's pieces.  The model puts a
    space before each piece again, so the pieces have the tokens of the text.
    """
    runs = pc.match_substring_regex(texts, _RUNS).to_numpy(zero_copy_only=False)
    if not runs.any():
        parts = pc.split_pattern(texts, " ")
        offsets = parts.offsets.to_numpy().astype(np.int64)
        return parts.flatten(), offsets - offsets[0]
    lists = [_RUN_START.split(t) if r else t.split(" ") for t, r in zip(texts.to_pylist(), runs)]
    return pa.array([p for x in lists for p in x], pa.large_string()), np.concatenate([[0], np.cumsum([len(x) for x in lists], dtype=np.int64)])


class TokenCounter:
    """Counts tokens with the model in a file.

    ``batch_bytes`` bounds the text that is encoded at once.  A longer piece
    without a space is cut before its line breaks, which are tokens of their own.
    """

    def __init__(self, path: str, batch_bytes: int = 1 << 20):
        from sentencepiece import SentencePieceProcessor

        self.model, self.batch_bytes = SentencePieceProcessor(model_file=path), batch_bytes
        pieces = map(self.model.id_to_piece, range(self.model.vocab_size()))
        spaces_kept = "".join(self.model.encode("  a", out_type=str)) == "▁▁▁a"
        if not spaces_kept or any("▁" in p.lstrip("▁") or "\n" in p for p in pieces):
            raise ValueError(f"tokens of {path} can cross spaces or line breaks")

    def _lengths(self, pieces: list[str]) -> Iterator[int]:
        waiting, size = [], 0
        for piece in pieces:
            if size + len(piece) > self.batch_bytes and waiting:
                yield from map(len, self.model.encode(waiting, num_threads=1))
                waiting, size = [], 0
            if len(piece) > self.batch_bytes:
                # Each line gets a space of its own before the break: one token too many.
                lines = _LINE_START.split(piece)
                yield sum(len(self.model.encode(x)) for x in lines) - len(lines) + 1
            else:
                waiting.append(piece)
                size += len(piece)
        yield from map(len, self.model.encode(waiting, num_threads=1))

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text; null counts as empty."""
        counts = [np.zeros(0, np.int64)]
        for part in text_pieces(texts):
            pieces, offsets = cut_at_spaces(part)
            coded = pieces.dictionary_encode()
            lengths = np.fromiter(self._lengths(coded.dictionary.to_pylist()), np.int64, len(coded.dictionary))
            counts.append(sums(lengths[coded.indices.to_numpy()], offsets))
        return np.concatenate(counts)


@lru_cache(1)
def _counter(name: str) -> TokenCounter:
    return TokenCounter(SparkFiles.get(name))


def count_tokens(spark: SparkSession, text: Column | str, model_path: str) -> Column:
    """Number of tokens of a text column, without begin or end tokens.

    Nothing is cut off, the names of special tokens count as ordinary text, and
    a null or empty text has no tokens.
    """
    spark.sparkContext.addFile(model_path)
    name = model_path.rsplit("/", 1)[-1]

    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(_counter(name)(texts))

    return count(F.col(text) if isinstance(text, str) else text)
