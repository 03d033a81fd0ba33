"""Packing tokenized documents into training sequences with a fixed number of open windows.

Every task reads its documents once and keeps a few windows open.  What is left
of a document after its full windows goes into the open window that it fills
best; when it fits none, the fullest window is topped up with its beginning and
written.  At the end of a task the open windows are poured together, and the one
remainder of each task is merged with those of other tasks.
"""

from __future__ import annotations

import json
import os
import string
import zlib
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.llm.tables import read
from recordweave.llm.worker_tables import kept
from recordweave.session import cut_lineage

WINDOW = 4096
OPEN_WINDOWS = 32
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_TEXT = 2
# So many words are encoded in one string, each followed by this digit.
TOGETHER, DIGIT = 200, b"7"
MARKS = string.punctuation.encode()
# How a tokenizer whose words can be encoded one by one cuts a text.
CUTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# So many tasks' remainders are merged by one task: at most 256 windows of tokens.
MERGED_TASKS = 256

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


class WholeTexts:
    """Token ids of whole texts, for any tokenizer."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        return (np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))


class WordTokens(dict):
    """Token ids by white-space separated word, each encoded when it is first met.

    For tokenizers that lower-case and cut texts by ``CUTS``: they drop white
    space and never merge across it, a digit, or a letter and a punctuation mark, so a
    text's ids are those of its words.  Words are UTF-8 with A-Z in lower case; ids are kept
    in one growing array.  When ``most`` words are known, the less used half is forgotten.
    """

    def __init__(self, tokenizer, most: int = 600_000):
        super().__init__()
        self.tokenizer, self.most = tokenizer, most
        [self.digit] = tokenizer.encode(DIGIT.decode(), add_special_tokens=False).ids
        self.special = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]
        self._clear()

    def _clear(self) -> None:
        self.clear()
        self.ids, self.starts, self.counts = np.zeros(1 << 20, np.uint32), np.zeros(1, np.int64), np.zeros(0, np.int64)
        self.uses = np.zeros(0, np.int64)

    def _forget(self) -> None:
        kept = np.sort(np.argsort(self.uses, kind="stable")[-(self.most // 2):])
        words, ids, counts, uses = list(self), self._ids_of(kept), self.counts[kept], self.uses[kept] // 2
        self._clear()
        self._store([words[i] for i in kept], ids, counts)
        self.uses = uses

    def _store(self, words: list[bytes], ids: np.ndarray, counts: np.ndarray) -> None:
        end = int(self.starts[-1])
        if end + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(ids)), np.uint32)])
        self.ids[end:end + len(ids)] = ids
        self.update(zip(words, range(len(self.counts), len(self.counts) + len(words))))
        self.counts = np.concatenate([self.counts, counts])
        self.starts = np.concatenate([self.starts, end + np.cumsum(counts)])
        self.uses = np.concatenate([self.uses, np.zeros(len(words), np.int64)])

    def _ids_of(self, at: np.ndarray) -> np.ndarray:
        counts = self.counts[at]
        before = np.cumsum(counts) - counts
        return self.ids[np.repeat(self.starts[at] - before, counts) + np.arange(counts.sum())]

    def _encode_words(self, words: list[bytes]) -> None:
        # Words are encoded faster in one string than alone; a digit, always a token of its own, parts them.
        joined, alone = [w for w in words if DIGIT not in w], [w for w in words if DIGIT in w]
        texts = [b"".join(w + b" " + DIGIT + b" " for w in joined[i:i + TOGETHER]) for i in range(0, len(joined), TOGETHER)]
        found = [np.array(x.ids, np.uint32) for x in
                 self.tokenizer.encode_batch_fast([t.decode() for t in texts + alone], add_special_tokens=False)]
        flat = np.concatenate([np.zeros(0, np.uint32), *found[:len(texts)]])
        marks = flat == self.digit
        counts = np.concatenate([np.diff(np.flatnonzero(marks), prepend=-1) - 1, np.array([len(x) for x in found[len(texts):]], np.int64)])
        self._store(joined + alone, np.concatenate([flat[~marks], *found[len(texts):]]), counts)

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words; one that ends in punctuation has the ids of the word before it and of the marks."""
        ends, parts, needed = [], [], {}
        for word in words:
            bare = word.rstrip(MARKS)
            if len(bare) < len(word) and bare[-1:].isalpha() and not any(s in word for s in self.special):
                ends.append(word)
                parts += (bare, word[len(bare):])
            else:
                needed[word] = None
        needed.update(dict.fromkeys(parts))
        if needed := [w for w in needed if w not in self]:
            self._encode_words(needed)
        at = np.fromiter(map(self.__getitem__, parts), np.int64, len(parts))
        self._store(ends, self._ids_of(at), self.counts[at].reshape(-1, 2).sum(axis=1))

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, from one lookup over the words of all."""
        split = [t.encode("utf-8", "replace").lower().split() for t in texts]
        words = [w for ws in split for w in ws]
        if len(self) > self.most:
            self._forget()
        at = np.fromiter(map(self.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(at < 0)
        new = [words[i] for i in unknown]
        self._learn(list(dict.fromkeys(new)))
        at[unknown] = np.fromiter(map(self.__getitem__, new), np.int64, len(new))
        self.uses[at] += 1
        flat, ends = self._ids_of(at), np.cumsum(self.counts[at])
        word_ends = np.cumsum([len(ws) for ws in split])
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], word_ends]).astype(np.int64)]
        return (flat[a:b] for a, b in zip(bounds[:-1], bounds[1:]))


def text_tokens(definition: str) -> WordTokens | WholeTexts:
    """An encoder for the tokenizer that ``definition``, the text of its file, describes."""
    from tokenizers import Tokenizer

    parts = json.loads(definition)
    steps = [(parts.get("normalizer") or {}).get("normalizers", []), (parts.get("pre_tokenizer") or {}).get("pretokenizers", [])]
    lowers = any(step["type"] == "Lowercase" for step in steps[0])
    cuts = steps[1] and steps[1][0]["type"] == "Split" and (steps[1][0]["pattern"], steps[1][0]["behavior"], steps[1][0]["invert"]) == (
        {"Regex": CUTS}, "Removed", True)
    return (WordTokens if lowers and cuts else WholeTexts)(Tokenizer.from_str(definition))


def _text_tokens(definition: str) -> WordTokens | WholeTexts:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return text_tokens(definition)


class Packer:
    """Open windows of one task; ``rows`` collects the pieces of written sequences."""

    def __init__(self, number, window: int = WINDOW, open_windows: int = OPEN_WINDOWS):
        self.number, self.window, self.open_windows = number, window, open_windows
        self.open: list[tuple[list, int]] = []  # pieces (doc_id, start, ids, doc_tokens), tokens held
        self.rows: list[tuple] = []
        self.written = 0

    def write(self, pieces: list) -> None:
        sequence, offset = self.number(self.written), 0
        self.written += 1
        for doc_id, start, ids, doc_tokens in pieces:
            self.rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), doc_tokens, sequence, offset))
            offset += len(ids)

    def add(self, doc_id, start: int, ids: np.ndarray, doc_tokens: int) -> None:
        while len(ids) >= self.window:
            self.write([(doc_id, start, ids[:self.window], doc_tokens)])
            start, ids = start + self.window, ids[self.window:]
        while len(ids):
            fits = [(held, i) for i, (_, held) in enumerate(self.open) if held + len(ids) <= self.window]
            if fits:
                held, i = max(fits)
                pieces = self.open[i][0] + [(doc_id, start, ids, doc_tokens)]
                self.open[i] = (pieces, held + len(ids))
                if held + len(ids) == self.window:
                    self.write(self.open.pop(i)[0])
                return
            if len(self.open) < self.open_windows:
                self.open.append(([(doc_id, start, ids, doc_tokens)], len(ids)))
                return
            pieces, held = self.open.pop(max(range(len(self.open)), key=lambda i: self.open[i][1]))
            room = self.window - held
            self.write(pieces + [(doc_id, start, ids[:room], doc_tokens)])
            start, ids = start + room, ids[room:]

    def pour(self) -> list:
        """Pour the open windows together, write the full ones and return the pieces of the rest."""
        rest, held = [], 0
        for pieces, _ in sorted(self.open, key=lambda w: -w[1]):
            for doc_id, start, ids, doc_tokens in pieces:
                while held + len(ids) >= self.window:
                    room = self.window - held
                    self.write(rest + [(doc_id, start, ids[:room], doc_tokens)])
                    start, ids, rest, held = start + room, ids[room:], [], 0
                if len(ids):
                    rest.append((doc_id, start, ids, doc_tokens))
                    held += len(ids)
        self.open = []
        return rest

    def write_in_powers(self, pieces: list) -> None:
        """Write the last pieces as sequences whose lengths are powers of two, which need no padding."""
        left = sum(len(p[2]) for p in pieces)
        pieces = list(pieces)
        while left:
            room = size = 1 << (left.bit_length() - 1)
            sequence = []
            while room:
                doc_id, start, ids, doc_tokens = pieces.pop(0)
                sequence.append((doc_id, start, ids[:room], doc_tokens))
                if len(ids) > room:
                    pieces.insert(0, (doc_id, start + room, ids[room:], doc_tokens))
                room -= len(sequence[-1][2])
            self.write(sequence)
            left -= size


def _portions(batches: Iterable[pa.RecordBatch], chars: int = 2_000_000) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of some documents at a time, so that memory follows the longest text and not the batch."""
    ids, texts, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc_id)
            texts.append(text.as_py() or "")
            held += len(texts[-1])
            if held >= chars:
                yield ids, texts
                ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, open_windows: int = OPEN_WINDOWS,
                   end_of_text: int = END_OF_TEXT) -> DataFrame:
    """Cut and pack the tokens of ``docs`` into sequences of at most ``window`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; a null text is empty, and every
    document ends with the token ``end_of_text``, so an empty one has a single
    token.  Rows that repeat a ``doc_id`` are packed as documents of their own.
    Returns one row per piece: ``doc_id``, ``start`` (tokens of its document
    before it), ``length``, ``ids_crc32`` of its ids as little-endian 32-bit
    numbers, ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Every sequence is full, except the last few of up to 256 tasks together,
    whose lengths are powers of two.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = f"{PIECES}, ids array<long>, task long"
    arrow = pa.schema([(n, pa.int64()) for n in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
                      + [("ids", pa.list_(pa.int64())), ("task", pa.int64())])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, tokens = TaskContext.get().partitionId(), kept(_text_tokens, definition.value)
        packer = Packer(lambda n: task << 33 | n << 1, window, open_windows)
        for doc_ids, texts in _portions(batches):
            for doc_id, ids in zip(doc_ids, tokens.encode(texts)):
                packer.add(doc_id, 0, np.append(ids, np.uint32(end_of_text)), len(ids) + 1)
            if packer.rows:
                yield batch_of([(*r, None, task) for r in packer.rows])
                packer.rows = []
        rest = packer.pour()
        rows = [(*r, None, task) for r in packer.rows]
        rows += [(doc_id, start, len(ids), None, n, None, None, ids.tolist(), task) for doc_id, start, ids, n in rest]
        if rows:
            yield batch_of(rows)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        group = int(rows["task"].iloc[0]) // MERGED_TASKS
        packer = Packer(lambda n: group << 33 | n << 1 | 1, window, open_windows)
        rows = rows.sort_values(["task", "doc_id", "start"])
        packer.open = [([(None if pd.isna(r.doc_id) else int(r.doc_id), r.start, np.asarray(r.ids, np.uint32), r.doc_tokens)], 0)
                       for r in rows.itertuples()]
        packer.write_in_powers(packer.pour())
        out = pd.DataFrame(packer.rows, columns=[f.name for f in arrow][:7])
        return out.astype({"doc_id": "Int64"})

    # Tokenizing runs once: both parts below read the written pieces.
    packed = cut_lineage(docs.select("doc_id", "text").mapInArrow(pack, schema))
    rest = packed.filter(F.col("ids").isNotNull())
    merged = rest.groupBy(F.floor(F.col("task") / MERGED_TASKS)).applyInPandas(merge, PIECES)
    return packed.filter(F.col("ids").isNull()).drop("ids", "task").unionByName(merged)


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """All documents packed into sequences of at most 4,096 tokens, one row per piece."""
    return pack_documents(read(spark, location, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
