"""Scoring documents by the difference of two language models' cross-entropies.

A model of wanted text and a model of all text share one vocabulary, order and
smoothing.  A document whose words the wanted-text model expects more than the
general one gets a negative score.  The documents are halved by a hash, and each
half is scored with counts from the other, so that no document scores itself.

Every word and word pair is counted by itself, under a 64-bit hash, however many
there are; no task and no broadcast holds all of them.  Documents are gathered in
blocks, and a block asks for each of its distinct words and pairs once.  The
counts are dealt over shuffle partitions by hash, summed there, and sent back to
the blocks that asked, so that a very common word costs one entry a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.llm.shingles import hashed_words, mixed, texts_of
from recordweave.llm.tables import checked, read

# Words after which a block is full; larger blocks repeat fewer words and take more of a task's memory.
BLOCK_WORDS = 1 << 21
PAIR_SHARE = 0.7
# Stands before the first word of every document.
START = np.zeros(1, np.uint64)
# What blocks and places send each other.
MESSAGE = pa.schema([("place", pa.int64()), ("block", pa.int64()), ("numbers", pa.list_(pa.int64())), ("keys", pa.binary()), ("counts", pa.binary())])
MESSAGE_DDL = "place long, block long, numbers array<long>, keys binary, counts binary"


def _half() -> Column:
    return F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2))


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, most of them small, in few bytes."""
    planes = np.ascontiguousarray(numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, size * 8, codec="zstd"), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def packed_keys(keys: np.ndarray) -> bytes:
    """Keys in sorted runs as their differences, which are shorter."""
    return packed(np.diff(keys, prepend=START))


def unpacked_keys(data: bytes, size: int) -> np.ndarray:
    return np.cumsum(unpacked(data, size).view(np.uint64), dtype=np.uint64)


class Block:
    """The distinct words and word pairs of some documents, in the order in which ``places`` partitions hold them.

    ``known`` are the sorted hashes of the words, the first being ``START``;
    ``stream`` is the text of all documents as positions in ``known``.
    """

    def __init__(self, known: np.ndarray, stream: np.ndarray, places: int):
        self.inner = np.flatnonzero(stream)
        codes, self.pair_of, self.pair_counts = np.unique(
            stream[self.inner - 1] * len(known) + stream[self.inner], return_inverse=True, return_counts=True)
        self.before, self.word = np.divmod(codes, len(known))
        self.word_counts = np.bincount(stream, minlength=len(known))
        self.document = np.cumsum(stream == 0)[self.inner] - 1
        pairs = mixed(known[self.before] * np.uint64(3) + known[self.word])
        self.asked = [self._dealt(keys, places) for keys in (known, pairs)]

    @staticmethod
    def _dealt(keys: np.ndarray, places: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The sorted keys, their order, and where each place's range of keys begins and ends."""
        order = np.argsort(keys)
        first = np.array([(place << 64) // places for place in range(places)], np.uint64)
        return keys[order], order, np.append(np.searchsorted(keys[order], first), len(keys))


def _messages(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), MESSAGE.types)], schema=MESSAGE)


def _asking(places: int):
    """Turns documents into blocks: one message to every place, and one that holds the documents."""
    def block(number: int, group: int, ids: list, texts: list) -> pa.RecordBatch:
        known, stream = np.unique(np.concatenate([x for words in texts for x in (START, words)]), return_inverse=True)
        asks = Block(known, stream, places)
        (words, word_order, word_ends), (pairs, pair_order, pair_ends) = asks.asked
        word_counts, pair_counts = asks.word_counts[word_order], asks.pair_counts[pair_order]
        rows = [(places + number % places, number, [len(stream), len(known), *ids], packed_keys(known), packed(stream))]
        for place in range(places):
            w, p = slice(*word_ends[place:place + 2]), slice(*pair_ends[place:place + 2])
            rows.append((place, number, [group, w.stop - w.start, p.stop - p.start], packed_keys(np.concatenate([words[w], pairs[p]])),
                         packed(np.concatenate([word_counts[w], pair_counts[p]]))))
        return _messages(rows)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting = TaskContext.get().partitionId() << 32, {}
        for key, text in texts_of(batches):
            ids, texts, size = waiting.pop(key["group"], ([], [], 0))
            words = hashed_words(text)
            ids.append(key["doc_id"])
            texts.append(words)
            size += len(words) + 1
            if size < BLOCK_WORDS:
                waiting[key["group"]] = ids, texts, size
            else:
                yield block(number, key["group"], ids, texts)
                number += 1
        for group, (ids, texts, _) in waiting.items():
            yield block(number, group, ids, texts)
            number += 1

    return ask


def _answering(places: int):
    """Sums the counts of one place and answers every block with those of the half that it is not in."""
    def sums(asked: list[tuple[int, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        keys, at = np.unique(np.concatenate([keys for _, keys, _ in asked]), return_inverse=True)
        found, answers = np.zeros((2, 2, len(keys)), np.int64), np.split(at, np.cumsum([len(keys) for _, keys, _ in asked])[:-1])
        for (group, _, counts), own in zip(asked, answers):
            found[group >> 1, :(group & 1) + 1, own] += counts[:, None]
        # The start of a text is a context, not a word.
        return found, answers, found[:, :, keys != START[0]]

    def answer(messages: pa.Table) -> pa.Table:
        rows = messages.to_pylist()
        if rows[0]["place"] >= places:
            return messages
        words, pairs = [], []
        for row in rows:
            group, split, rest = row["numbers"]
            keys, counts = unpacked_keys(row["keys"], split + rest), unpacked(row["counts"], split + rest)
            words.append((group, keys[:split], counts[:split]))
            pairs.append((group, keys[split:], counts[split:]))
        (word_sums, word_places, real), (pair_sums, pair_places, _) = sums(words), sums(pairs)
        totals = [[*real[half].sum(axis=1).tolist(), int((real[half, 0] > 0).sum())] for half in (0, 1)]
        out = []
        for row, (group, _, _), w, p in zip(rows, words, word_places, pair_places):
            other = 1 - (group >> 1)
            counts = np.concatenate([word_sums[other][:, w], pair_sums[other][:, p]], axis=1)
            out.append((row["place"], row["block"], totals[other], None, packed(counts.ravel())))
        return pa.Table.from_batches([_messages(out)])

    return answer


def losses(words: np.ndarray, pairs: np.ndarray, block: Block, total: int, distinct: int) -> np.ndarray:
    """The loss of each distinct pair of ``block`` in a corpus of ``total`` words, ``distinct`` of them known and one unknown."""
    chance, seen = (words[block.word] + 1) / (total + distinct + 1), words[block.before]
    # After a word that the corpus lacks, single words alone decide.
    share = np.where(seen > 0, PAIR_SHARE, 0)
    return -np.log(share * pairs / np.maximum(seen, 1) + (1 - share) * chance)


def _scoring(places: int):
    """Scores the documents of one block with the counts from all places."""
    def score(messages: pa.Table) -> pa.Table:
        rows = sorted(messages.to_pylist(), key=lambda row: row["place"])
        held = rows.pop()
        size, distinct_words, *ids = held["numbers"]
        block = Block(unpacked_keys(held["keys"], distinct_words), unpacked(held["counts"], size), places)
        sizes = [np.diff(ends) for _, _, ends in block.asked]
        parts = [unpacked(row["counts"], 2 * (w + p)).reshape(2, -1) for row, w, p in zip(rows, *sizes)]
        found = []
        for i, (_, order, _) in enumerate(block.asked):
            counts = np.zeros((2, len(order)), np.int64)
            counts[:, order] = np.concatenate([x[:, w:] if i else x[:, :w] for x, w in zip(parts, sizes[0])], axis=1)
            found.append(counts)
        words, pairs = found
        every, wanted, distinct = np.sum([row["numbers"] for row in rows], axis=0)
        change = losses(words[1], pairs[1], block, wanted, distinct) - losses(words[0], pairs[0], block, every, distinct)
        tokens = np.bincount(block.document, minlength=len(ids))
        scores = np.bincount(block.document, change[block.pair_of], len(ids)) / np.maximum(tokens, 1)
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "tokens": pa.array(tokens, pa.int64()), "score": pa.array(scores, pa.float64())})

    return score


def relevance(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id, tokens, score`` of each document; lower scores are more like the ``wanted`` documents.

    ``docs`` needs ``doc_id`` and ``text``, ``wanted`` the ``doc_id`` of wanted
    documents.  ``score`` is the mean, over the words of the whole text, of the
    wanted-text model's loss less the general model's, in nats; 0 without words.
    Repeated rows count as often as they stand there and are scored alike.
    """
    places = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    marks = checked(wanted.select("doc_id").distinct()).withColumn("wanted", F.lit(True))
    group = _half() * 2 + F.coalesce("wanted", F.lit(False)).cast("long")
    asked = (docs.select("doc_id", "text").join(marks, "doc_id", "left")
             .select(F.struct(group.alias("group"), "doc_id").alias("key"), "text").mapInArrow(_asking(places), MESSAGE_DDL))
    answered = asked.groupBy("place").applyInArrow(_answering(places), MESSAGE_DDL)
    return answered.groupBy("block").applyInArrow(_scoring(places), "doc_id long, tokens long, score double")


def document_relevance(spark: SparkSession, location: str) -> DataFrame:
    """How much each document reads like those labelled as good and not toxic."""
    good = read(spark, location, "labels").filter("quality = 1 and toxic = 0")
    return relevance(read(spark, location, "documents"), good)
