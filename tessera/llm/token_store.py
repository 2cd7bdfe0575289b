"""Token ids of documents in binary files with random access to every token.

A file holds segments of directly addressable codes.  An id is split into
chunks of eight bits.  Level 0 has the lowest chunk of every id; a bitmap marks
the ids that go on in level 1, and so on.  The rank directory of a bitmap, with
a running count of ones before each 512 bits, gives the place of an id's next
chunk, so any token is read from a few bytes of each level.

Layout, little-endian: segments; an Arrow stream that lists the segments; an
Arrow stream that lists the documents with the end of each; the lengths of both
lists as two unsigned 64-bit integers; the mark ``TOKDAC01``.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.files import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.ragged import PieceEncoder, spans, text_bytes, text_pieces
from tessera.llm.storage import new_file, open_file

MARK = b"TOKDAC01"
_BLOCK = 512


def pack_segment(ids: np.ndarray) -> bytes:
    """Directly addressable codes of up to 2**32 - 1 ids."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        goes_on = rest > 255
        bits = np.packbits(np.pad(goes_on, (0, -len(rest) % _BLOCK)), bitorder="little")
        ones = np.bitwise_count(bits).reshape(-1, _BLOCK // 8).sum(axis=1, dtype=np.uint32)
        directory = np.cumsum(ones, dtype=np.uint32) - ones
        levels.append((len(rest), directory.tobytes() + bits.tobytes() + (rest & 255).astype(np.uint8).tobytes()))
        if not goes_on.any():
            break
        rest = rest[goes_on] >> 8
    return struct.pack("<I", len(levels)) + b"".join(struct.pack("<I", n) for n, _ in levels) + b"".join(b for _, b in levels)


class Segment:
    """Reads ids from the bytes of a segment."""

    def __init__(self, data: bytes):
        (n_levels,) = struct.unpack_from("<I", data)
        sizes = struct.unpack_from(f"<{n_levels}I", data, 4)
        at, self.levels = 4 + 4 * n_levels, []
        for n in sizes:
            blocks = -(-n // _BLOCK)
            directory = np.frombuffer(data, "<u4", blocks, at)
            bits = np.frombuffer(data, np.uint8, blocks * _BLOCK // 8, at + 4 * blocks)
            chunks = np.frombuffer(data, np.uint8, n, at + 4 * blocks + len(bits))
            self.levels.append((directory, bits, chunks))
            at += 4 * blocks + len(bits) + n

    def __len__(self) -> int:
        return len(self.levels[0][2])

    def take(self, positions: np.ndarray) -> np.ndarray:
        """The ids at any positions, without decoding others."""
        at = np.asarray(positions, np.int64)
        ids, owner = np.zeros(len(at), np.uint32), np.arange(len(at))
        for k, (directory, bits, chunks) in enumerate(self.levels):
            ids[owner] |= chunks[at].astype(np.uint32) << np.uint32(8 * k)
            on = bits[at >> 3] >> (at & 7).astype(np.uint8) & 1 > 0
            at, owner = at[on].astype(np.int64), owner[on]
            if not len(at):
                break
            block = at // _BLOCK
            inside = np.arange(_BLOCK // 8)
            words = bits.reshape(-1, _BLOCK // 8)[block]
            before = np.clip((at % _BLOCK)[:, None] - 8 * inside, 0, 8)
            at = directory[block] + np.bitwise_count(words & ((1 << before) - 1).astype(np.uint8)).sum(axis=1, dtype=np.int64)
        return ids

    def all(self) -> np.ndarray:
        """All ids in order."""
        ids = np.zeros(0, np.uint32)
        for _, bits, chunks in reversed(self.levels):
            level = chunks.astype(np.uint32)
            if len(ids):
                level[np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)] |= ids << np.uint32(8)
            ids = level
        return ids


def _table_bytes(**columns) -> bytes:
    table = pa.table(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


class TokenFile:
    """Random access to a written file."""

    def __init__(self, uri: str):
        self.file = open_file(uri)
        size = self.file.size()
        self.file.seek(size - 24)
        n_segments, n_documents, mark = struct.unpack("<QQ8s", self.file.read(24))
        if mark != MARK:
            raise ValueError(f"{uri} isn't a token file")
        self.file.seek(size - 24 - n_segments - n_documents)
        self.segments = pa.ipc.open_stream(self.file.read(n_segments)).read_all().to_pydict()
        self.documents = pa.ipc.open_stream(self.file.read(n_documents)).read_all()
        self.first = np.cumsum([0, *self.segments["n_ids"]])

    def segment(self, k: int) -> Segment:
        self.file.seek(self.segments["offset"][k])
        return Segment(self.file.read(self.segments["n_bytes"][k]))

    def take(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``, counted over the whole file."""
        parts = [np.zeros(0, np.uint32)]
        for k in range(len(self.first) - 1):
            low, high = max(start, self.first[k]), min(stop, self.first[k + 1])
            if low < high:
                parts.append(self.segment(k).take(np.arange(low, high) - self.first[k]))
        return np.concatenate(parts)

    def stored(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """Each document's id and token ids, with one segment in memory at a time."""
        k, have, at = 0, np.zeros(0, np.uint32), 0
        ends = self.documents["end"].to_numpy()
        for key, end in zip(self.documents["doc_id"].to_pylist(), ends.tolist()):
            need, parts = end - at, []
            while need > len(have):
                parts.append(have)
                need -= len(have)
                have, k = self.segment(k).all(), k + 1
            parts.append(have[:need])
            have, at = have[need:], end
            yield key, parts[-1] if len(parts) == 1 else np.concatenate(parts)


_VISIBLE = np.isin(np.arange(256), np.arange(0x21, 0x7F))
#: First bytes of characters that are no white space, whatever follows.
_OPENS = _VISIBLE | (np.arange(256) >= 0x80) & ~np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
_LETTER = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
_MARK = np.isin(np.arange(256), [*b".,;:!?"])
#: A piece that a line break sets apart from its neighbours.
_JOINS = re.compile(r" ?\S(?:.*\S)?", re.DOTALL).fullmatch


def cut_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts where the split pattern of byte-level tokenizers always does.

    That is before the last space of a run, before marks like commas after a
    letter or digit, and around a single line break.  Returns the pieces, which
    hold all of the text, and the offsets of each text's pieces.
    """
    raw, offsets = text_bytes(texts)
    cut = np.zeros(len(raw) + 1, bool)
    if len(raw) > 2:
        visible, line = _VISIBLE[raw], raw == 10
        cut[1:-2] = (raw[1:-1] == 32) & _OPENS[raw[2:]]
        cut[1:-1] |= _MARK[raw[1:]] & _LETTER[raw[:-1]] | line[1:] & visible[:-1]
        cut[2:-1] |= line[1:-1] & visible[:-2] & visible[2:]
    cut[offsets] = True
    ends = np.flatnonzero(cut)
    pieces = pa.Array.from_buffers(pa.large_string(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(raw)])
    return pieces, np.searchsorted(ends, offsets)


class _FileEncoder(PieceEncoder):
    """Encodes texts with the byte-level tokenizer in a file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__(self.encode_pieces, max_pieces=1_000_000)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        # A byte-level token has a character for each of its bytes.
        self.n_bytes = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(self.tokenizer.get_vocab_size())])

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces and the number of each, from joined lines of up to 500 pieces."""
        ids, lengths, waiting = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], []

        def flush() -> None:
            if not waiting:
                return
            found = self._ids("\n".join(waiting))
            sizes = np.fromiter((len(p.encode()) for p in waiting), np.int64, len(waiting))
            last = np.searchsorted(np.cumsum(self.n_bytes[found]), np.cumsum(sizes + 1) - 1)
            ids.append(np.delete(found, last[:-1] + 1))  # without the line breaks between pieces
            lengths.append(np.diff(last, prepend=-2) - 1)
            waiting.clear()

        for piece in pieces:
            if _JOINS(piece):
                waiting.append(piece)
                if len(waiting) == 500:
                    flush()
            else:
                flush()
                ids.append(self._ids(piece))
                lengths.append(np.array([len(ids[-1])]))
        flush()
        return np.concatenate(ids), np.concatenate(lengths)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces, offsets = cut_pieces(texts)
        coded = pieces.dictionary_encode()
        row = self._rows(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        lengths = self.lengths[row]
        return self.ids[spans(self.starts[row], lengths)], np.concatenate([[0], np.cumsum(lengths)])[offsets]


@lru_cache(1)
def _encoder(name: str) -> _FileEncoder:
    return _FileEncoder(SparkFiles.get(name))


def write_tokens(df: DataFrame, folder: str, tokenizer_path: str, end_id: int, doc_id: str = "doc_id", text: str = "text", segment_ids: int = 1 << 22) -> DataFrame:
    """Write the token ids of all texts in ascending order of ``doc_id`` and list the files.

    ``tokenizer_path`` is a byte-level tokenizer with a split at spaces.  Each
    document ends with ``end_id``.  A null or empty text has that id only; null
    ids come first, repeated rows are written as often as they occur.  Returns a
    row per file: file (its place in the order), path, n_tokens, n_documents.
    The files are written when the result is first used: materialise it once.
    """
    spark = df.sparkSession
    spark.sparkContext.addFile(tokenizer_path)
    name = tokenizer_path.rsplit("/", 1)[-1]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        uri, encoder = f"{folder}/part-{part:06d}.tokens", _encoder(name)
        waiting, keys, lengths, segments, written = [], [], [], [], 0

        def flush(out, everything: bool) -> None:
            nonlocal waiting, written
            while sum(map(len, waiting)) >= (1 if everything else segment_ids):
                ids = np.concatenate(waiting)
                waiting = [ids[segment_ids:]]
                data = pack_segment(ids[:segment_ids])
                segments.append((written, len(data), min(len(ids), segment_ids)))
                written += out.write(data) or len(data)

        with new_file(uri) as out:
            for batch in batches:
                done = 0
                for piece in text_pieces(batch.column(1), max_bytes=4 << 20):
                    ids, offsets = encoder(piece)
                    waiting.append(np.insert(ids, offsets[1:], end_id))
                    lengths.append(np.diff(offsets) + 1)
                    keys.append(batch.column(0).slice(done, len(piece)))
                    done += len(piece)
                    flush(out, False)
            flush(out, True)
            ends = np.cumsum(np.concatenate(lengths)) if lengths else np.zeros(0, np.int64)
            lists = [
                _table_bytes(**{k: pa.array([s[i] for s in segments], pa.int64()) for i, k in enumerate(("offset", "n_bytes", "n_ids"))}),
                _table_bytes(doc_id=pa.chunked_array(keys, pa.int64()), end=pa.array(ends)),
            ]
            out.write(b"".join(lists) + struct.pack("<QQ8s", len(lists[0]), len(lists[1]), MARK))
        if len(ends):
            yield pa.RecordBatch.from_pydict({"file": [part], "path": [uri], "n_tokens": [int(ends[-1])], "n_documents": [len(ends)]})

    rows = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, "file long, path string, n_tokens long, n_documents long")


def read_documents(files: DataFrame) -> DataFrame:
    """Read written files back: doc_id, start, n_tokens and ids_crc32 of each document.

    ``files`` is the materialised result of :func:`write_tokens`.  start counts
    the ids of all documents before; ids_crc32 is the checksum of the document's
    ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                rows = []
                for key, ids in TokenFile(path).stored():
                    rows.append((key, start, len(ids), zlib.crc32(ids.astype("<u4"))))
                    start += len(ids)
                    if len(rows) == 20_000:
                        yield _rows(rows)
                        rows = []
                yield _rows(rows)

    def _rows(rows: list[tuple]) -> pa.RecordBatch:
        names = ("doc_id", "start", "n_tokens", "ids_crc32")
        return pa.RecordBatch.from_pydict({k: pa.array([r[i] for r in rows], pa.int64()) for i, k in enumerate(names)})

    # One row for each file: their number, not the number of documents, bounds this window.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", "path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    count = max(1, files.count())
    return placed.repartition(count, "path").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
