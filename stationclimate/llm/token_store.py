"""Token ids in binary files that give any token without decoding a block.

A file stores ids as directly addressable codes: the lowest byte of every id is
in the first level; an id that needs more bytes has a continuation bit there
and its next byte in the next level, and so on. A rank directory counts the
continuation bits before every 512th, which leads from an id's byte in one
level to its byte in the next. So one id, or the ids of one document, are read
from their position alone.

    magic | documents n, ids m, levels k | ids of documents (n) | end of each document (n)
    then for each level: chunks c | bytes (c) | continuation bits (c, padded) | ranks

All numbers are little-endian 64-bit integers. Documents are written in
ascending order of their ids, by one range of ids per task; a file holds at
most ``MAX_IDS`` ids and one document more. Files get names of their own for
each attempt of a task, and the table of files, written when the tasks succeed,
names those that count.

Null text is empty and gives the end id alone. Rows that repeat an id are
written one after the other, and a null id comes first.
"""

from __future__ import annotations

import codecs
import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationclimate.llm.text import stored
from stationclimate.session import run_folder

MAGIC = np.frombuffer(b"DACIDS01", "<i8")
MAX_IDS = 8_000_000
SPAN = 512
NO_ID = np.iinfo(np.int64).min
_CACHE_SIZE = 600_000
_GROUP_BYTES = 8_000_000
# Latin and Cyrillic letters that stay single letters in lower case (İ doesn't), then ASCII marks.
_PLAIN_WORD = re.compile(r"([A-Za-zªµºÀ-ÖØ-öø-įı-ɏЀ-ҁ]+)([!-/:-@\[-`{-~]*)")


def _byte_letters() -> str:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves, the others for characters from 256 on.
    """
    others = iter(range(256, 512))
    return "".join(chr(b) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174 else chr(next(others)) for b in range(256))


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words seen before.

    For byte-level tokenizers that drop white space, so that no token spans two
    words, that ignore case, and that part letters from the marks after them. Words
    of plain letters and marks go straight to the model, as normalising does no more
    than lower their case; the tokenizer itself encodes all others.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where each text's ids end."""
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        runs = self._ids(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, runs), np.int64, len(runs)) // 4
        at = words.indices.to_numpy()
        counts = sizes[at]
        ends = np.concatenate([[0], np.cumsum(counts)])
        places = np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[at] - ends[:-1], counts)
        bounds = split.offsets.to_numpy()
        return np.frombuffer(b"".join(runs), "<u4")[places], ends[bounds[1:] - bounds[0]]

    def _ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian 32-bit integers; new words are remembered."""
        if len(self.known) > _CACHE_SIZE:
            # Frequent words are nearly all among those at hand.
            self.known = {"": b""} | {w: self.known[w] for w in words if w in self.known}
        known, rest = self.known, []
        for word in words:
            if word in known:
                continue
            if word.isascii() and word.isalpha():
                known[word] = self._piece(word.lower())
            elif plain := _PLAIN_WORD.fullmatch(word):
                known[word] = self._piece(plain[1].lower()) + self._piece(plain[2])
            else:
                rest.append(word)
        for word, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            known[word] = array("I", found.ids).tobytes()
        return [known[word] for word in words]

    def _piece(self, piece: str) -> bytes:
        """The ids of a run of lower-case letters or of marks."""
        ids = self.known.get(piece)
        if ids is None:
            text = piece if piece.isascii() else codecs.charmap_decode(piece.encode(), "strict", _BYTE_LETTERS)[0]
            ids = array("I", [token.id for token in self.model.tokenize(text)]).tobytes()
        return ids


_BYTE_LETTERS = _byte_letters()
_encoders: dict[str, WordEncoder] = {}


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in groups of a few megabytes of text, or of one longer text."""
    for batch in batches:
        group = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64) // _GROUP_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def packed(doc_ids: np.ndarray, ends: np.ndarray, ids: np.ndarray) -> list[bytes]:
    """A file's content."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        bits = np.concatenate([bits, np.zeros(-len(bits) % 8, np.uint8)])
        ranks = np.concatenate([[0], np.cumsum(np.add.reduceat(more, np.arange(0, len(more), SPAN), dtype=np.int64))]) \
            if len(more) else np.zeros(1, np.int64)
        chunks = (rest & 255).astype(np.uint8)
        levels += [np.array([len(rest)], "<i8").tobytes(), chunks.tobytes(), bytes(-len(chunks) % 8), bits.tobytes(),
                   ranks.astype("<i8").tobytes()]
        rest = rest[more] >> np.uint32(8)
    head = np.array([len(doc_ids), len(ids), len(levels) // 5], "<i8")
    return [MAGIC.tobytes(), head.tobytes(), doc_ids.astype("<i8").tobytes(), ends.astype("<i8").tobytes(), *levels]


class TokenFile:
    """Random access to the ids of one file's content."""

    def __init__(self, content: bytes):
        numbers = np.frombuffer(content, "<i8", len(content) // 8)
        if numbers[0] != MAGIC[0]:
            raise ValueError("not a file of token ids")
        n, self.size, levels = map(int, numbers[1:4])
        self.doc_ids, self.ends, at, self.levels = numbers[4:4 + n], numbers[4 + n:4 + 2 * n], 4 + 2 * n, []
        for _ in range(levels):
            count = int(numbers[at])
            whole, bits, spans = -(-count // 8), -(-count // 64), -(-count // SPAN)
            self.levels.append((np.frombuffer(content, np.uint8, count, 8 * (at + 1)),
                                np.frombuffer(content, np.uint8, 8 * bits, 8 * (at + 1 + whole)),
                                numbers[at + 1 + whole + bits:][:spans + 1]))
            at += 2 + whole + bits + spans

    def _rank(self, level: int, at: int) -> int:
        """Continuation bits before a position."""
        _, bits, ranks = self.levels[level]
        span = at // SPAN
        return int(ranks[span]) + int(np.unpackbits(bits[span * SPAN // 8:-(-at // 8)], bitorder="little")[:at - span * SPAN].sum())

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from one position up to another."""
        found, places = np.zeros(stop - start, np.uint32), np.arange(stop - start)
        for level, (chunks, bits, _) in enumerate(self.levels):
            found[places] |= chunks[start:stop].astype(np.uint32) << np.uint32(8 * level)
            more = np.unpackbits(bits[start // 8:-(-stop // 8)], bitorder="little")[start % 8:][:stop - start].view(bool)
            if not more.any():
                break
            places, start, stop = places[more], self._rank(level, start), self._rank(level, stop)
        return found

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Id, first position and token ids of every document."""
        start = 0
        for doc_id, end in zip(self.doc_ids.tolist(), self.ends.tolist()):
            yield None if doc_id == NO_ID else doc_id, start, self.ids(start, end)
            start = end


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int, max_ids: int = MAX_IDS) -> DataFrame:
    """Write all texts' ids under ``folder``; returns one row for each file: ``file``, ``start``, ``n_ids``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.setdefault(tokenizer_file, None) or WordEncoder(tokenizer_file)
        _encoders[tokenizer_file] = encoder
        part, held, count, number = TaskContext.get().partitionId(), [], 0, 0

        def flush() -> pa.RecordBatch:
            doc_ids, sizes, ids = map(np.concatenate, zip(*held))
            name = f"{folder}/ids-{part:06d}-{number:04d}-{uuid4().hex}.dac"
            system, path = _open(name)
            system.create_dir(path.rsplit("/", 1)[0])
            with system.open_output_stream(path) as out:
                for piece in packed(doc_ids, np.cumsum(sizes), ids):
                    out.write(piece)
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([name]), pa.array([len(ids)])],
                ["part", "number", "file", "n_ids"])

        for group in _groups(batches):
            ids, ends = encoder.encode(group["text"])
            ids, ends = np.insert(ids, ends, end_id), ends + np.arange(1, len(ends) + 1)
            doc_ids, start = group["doc_id"].to_numpy(), 0
            while len(ends):
                n = min(len(ends), int(np.searchsorted(ends, start + max_ids - count)) + 1)
                stop = int(ends[n - 1])
                held.append((doc_ids[:n], np.diff(ends[:n], prepend=start), ids[start:stop]))
                count += stop - start
                doc_ids, ends, start = doc_ids[n:], ends[n:], stop
                if count >= max_ids:
                    yield flush()
                    held, count, number = [], 0, number + 1
        if held:
            yield flush()

    rows = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = stored(ordered.mapInArrow(write, "part int, number int, file string, n_ids long"), "token-files")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"), "n_ids")


def read_documents(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document in the files."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, first in zip(batch["file"], batch["start"]):
                system, path = _open(name)
                with system.open_input_file(path) as source:
                    content = TokenFile(source.read())
                yield pd.DataFrame([(doc_id, int(first) + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                                    for doc_id, start, ids in content.documents()],
                                   columns=["doc_id", "start", "n_tokens", "ids_crc32"]).astype({"doc_id": "Int64"})

    spread = files.repartitionByRange(max(1, files.count()), "file")
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenised(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write the documents' ids under the shared checkpoint folder and describe what the files hold."""
    return read_documents(write_tokens(docs, tokenizer_file, run_folder(docs.sparkSession, "token-ids"), end_id))
