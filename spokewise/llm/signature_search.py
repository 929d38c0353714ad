"""Ranked lexical search with bit-sliced Bloom signatures.

`build` reads each text once and gives it a signature: a Bloom filter of its
terms, and of the terms that occur at least 2, 3, 5 and 9 times in it. Texts
with signatures of one width are put in a block and the bits are stored by slice:
one bitmap over the block's documents for each bit. The documents that may hold a
term are the AND of a few slices, never too few of them. Adding up what each
term could be worth so gives every document an upper bound of its score.

`search` first scores the documents with the highest bounds exactly. Every
document whose bound reaches an item's k-th best of these scores is then scored
exactly too; the others are proved to be no better. So results are exact.

A term is a run of letters, digits and characters beyond ASCII; only A-Z are
lower-cased. A term's weight falls with the share of documents that hold it, and
its occurrences count less the longer the text is (see `Corpus`).

A null text has no terms and is never found; documents without an id are left
out. Rows that repeat an id are documents of their own. Equal scores go by
ascending id. Every item row is ranked by itself; one without terms finds
nothing. Empty tables give an empty result, and other columns are left out.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: UTF-8 bytes of terms in lower case; what stands between terms becomes a space.
TERM_BYTES = bytes(ord(chr(x).lower()) if chr(x).isalnum() else 32 for x in range(128)) + bytes(range(128, 256))
#: A signature also tells which terms occur this often.
LEVELS = (1, 2, 3, 5, 9)
HASHES = 3
BITS_PER_KEY = 16
#: A very long text gets denser bits: higher bounds, but none missed.
WIDTHS = 64, 1 << 21
BLOCK_BITS = 1 << 24
BLOCK_ROWS = 2_048
TERMS_REMEMBERED = 500_000
#: Items searched for at once. Their terms are sent to every task.
ITEMS_AT_ONCE = 2_000
#: copies: how many rows of the block have the same text and come before this one.
INDEX_SCHEMA = "doc_ids array<{id}>, sizes array<int>, copies array<int>, width int, slices binary"


def terms(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


class Corpus(NamedTuple):
    """How many documents have terms, and how many terms they have together."""

    documents: int
    terms: int

    def weight(self, holding: int) -> int:
        """What a term is worth that ``holding`` documents hold."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holding + 1)))

    def length_factor(self, size):
        """How much a text of ``size`` terms damps repeated terms; 100 at average length."""
        return 75 + (25 * size * self.documents) // max(1, self.terms)

    def score(self, weights: list[tuple[int, int]], size: int) -> int:
        """Sum over (weight, occurrences in the text)."""
        damp = 12 * self.length_factor(size)
        return sum(weight * ((1_000_000_000 * n) // (1000 * n + damp)) for weight, n in weights)


class Query(NamedTuple):
    """The items of a search: each has numbers of distinct terms and their weights times repeats."""

    corpus: Corpus
    hashes: np.ndarray
    number: dict[bytes, int]
    items: list[tuple[np.ndarray, np.ndarray]]


def spots(hashes: np.ndarray, level: int, width: int) -> list[np.ndarray]:
    """The bits of each term at a level, for signatures of ``width`` bits, a power of two."""
    mixed = (hashes + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return [((mixed >> np.uint64(21 * i)) & np.uint64(width - 1)).astype(np.int64) for i in range(HASHES)]


def slices(documents: list[tuple[np.ndarray, np.ndarray]], width: int) -> np.ndarray:
    """Bits by slice of documents given as (hashes of terms, occurrences)."""
    bits = np.zeros((width, len(documents)), bool)
    column = np.repeat(np.arange(len(documents)), [len(hashes) for hashes, _ in documents])
    hashes, counts = (np.concatenate(x) for x in zip(*documents, strict=True))
    for level, least in enumerate(LEVELS):
        often = counts >= least
        for spot in spots(hashes[often], level, width):
            bits[spot, column[often]] = True
    return np.packbits(bits, axis=1)


def build(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the signatures of ``docs`` to the new folder ``path``."""
    rows = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    schema = INDEX_SCHEMA.format(id=rows.schema["doc_id"].dataType.simpleString())

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, known = defaultdict(list), {}
        id_type = None
        for batch in batches:
            id_type = batch.column("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                found = Counter(terms(text))
                if not found:
                    continue
                if len(known) > TERMS_REMEMBERED:
                    known.clear()
                for term in found:
                    if term not in known:
                        known[term] = xxhash.xxh64_intdigest(term)
                hashes = np.array([known[term] for term in found], np.uint64)
                counts = np.fromiter(found.values(), np.int64, len(found))
                keys = sum(int((counts >= least).sum()) for least in LEVELS)
                width = min(max(WIDTHS[0], 1 << (BITS_PER_KEY * keys - 1).bit_length()), WIDTHS[1])
                held = blocks[width]
                held.append((doc_id, int(counts.sum()), xxhash.xxh3_128_digest(text), hashes, counts))
                if len(held) >= min(BLOCK_ROWS, max(8, BLOCK_BITS // width)):
                    yield block(blocks.pop(width), width, id_type)
        for width, held in blocks.items():
            yield block(held, width, id_type)

    def block(held: list[tuple], width: int, id_type: pa.DataType) -> pa.RecordBatch:
        held.sort(key=lambda row: row[0])
        bits, seen, copies = slices([row[3:] for row in held], width), Counter(), []
        for row in held:
            copies.append(seen[row[2]])
            seen[row[2]] += 1
        return pa.RecordBatch.from_arrays(
            [pa.array([[row[0] for row in held]], pa.list_(id_type)), pa.array([[row[1] for row in held]], pa.list_(pa.int32())),
             pa.array([copies], pa.list_(pa.int32())), pa.array([width], pa.int32()), pa.array([bits.tobytes()], pa.binary())],
            names=["doc_ids", "sizes", "copies", "width", "slices"])

    rows.mapInArrow(signed, schema).write.parquet(path)


def bounds(query: Query, sizes: np.ndarray, width: int, packed: bytes) -> np.ndarray:
    """What each document of a block can score at most, a row for each item."""
    bits = np.frombuffer(packed, np.uint8).reshape(width, -1)
    damp = 12.0 * query.corpus.length_factor(sizes.astype(np.int64))
    total, before = np.zeros((len(query.items), len(sizes))), 0.0
    for level in range(len(LEVELS)):
        first, *others = spots(query.hashes, level, width)
        may = bits[first]
        for spot in others:
            may &= bits[spot]
        held = np.unpackbits(may, axis=1, count=len(sizes)).astype(np.float32)
        # Below the next level a term occurs at most so often; beyond the last one, any number of times.
        most = LEVELS[level + 1] - 1 if level + 1 < len(LEVELS) else math.inf
        worth = 1e9 / (1000 + damp / most)
        for row, (numbers, weights) in enumerate(query.items):
            total[row] += (weights.astype(np.float32) @ held[numbers]) * (worth - before)
        before = worth
    return total * (1 + 1e-5)  # more than single precision can lose


def document_frequencies(docs: DataFrame, wanted: set[bytes], text_col: str = "text") -> dict[bytes, int]:
    """How many documents hold each of ``wanted``; terms in none are left out."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                held.update(wanted.intersection(terms(text)))
        yield pa.RecordBatch.from_pydict({"term": pa.array(list(held), pa.binary()), "n": pa.array(list(held.values()), pa.int64())})

    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).cast("binary"))
    found = texts.mapInArrow(counted, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {bytes(row.term): row.n for row in found.toLocalIterator()}


def _query(corpus: Corpus, texts: list[str | None], holding: dict[bytes, int]) -> Query:
    number = {term: i for i, term in enumerate(holding)}
    weight = np.array([corpus.weight(n) for n in holding.values()], np.int64)
    items = []
    for text in texts:
        found = Counter(term for term in terms((text or "").encode()) if term in number)
        numbers = np.array([number[term] for term in found], np.int64)
        items.append((numbers, weight[numbers] * np.fromiter(found.values(), np.int64, len(found))))
    return Query(corpus, np.array([xxhash.xxh64_intdigest(term) for term in holding], np.uint64), number, items)


def search(docs: DataFrame, index: str, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(item, rank, doc_id, score): the k best of ``docs``, whose signatures lie in ``index``, for each item."""
    spark = docs.sparkSession
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    wanted = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
    blocks = max(1, -(-wanted.count() // ITEMS_AT_ONCE))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    answers = [_search_block(spark, docs, index, wanted.where(part == number), k) for number in range(blocks)]
    result = answers[0]
    for more in answers[1:]:
        result = result.unionByName(more)
    return result


def _search_block(spark: SparkSession, docs: DataFrame, index: str, items: DataFrame, k: int) -> DataFrame:
    signatures = spark.read.parquet(index)
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, x: total + x)
    corpus = Corpus(*signatures.agg(F.coalesce(F.sum(F.size("sizes")), F.lit(0)), F.coalesce(F.sum(size), F.lit(0))).first())
    listed = items.collect()
    holding = document_frequencies(docs, {term for row in listed for term in terms((row.text or "").encode())})
    query = _query(corpus, [row.text for row in listed], holding)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    pairs = f"item int, doc_id {id_type}, bound double"

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The k documents with the highest bounds in a task, for each item."""
        best = None
        for doc_ids, found in _bounds(batches, query, k):
            top = np.argsort(-found, axis=1, kind="stable")[:, :k]
            new = np.take_along_axis(found, top, axis=1), doc_ids[top]
            if best is not None:
                new = tuple(np.concatenate(x, axis=1) for x in zip(best, new, strict=True))
                top = np.argsort(-new[0], axis=1, kind="stable")[:, :k]
                new = tuple(np.take_along_axis(x, top, axis=1) for x in new)
            best = new
        if best is not None:
            yield _pairs(np.repeat(np.arange(len(best[0])), best[0].shape[1]), best[1].ravel(), best[0].ravel())

    first = Window.partitionBy("item").orderBy(F.desc("bound"), "doc_id")
    likely = signatures.mapInArrow(highest, pairs).where("bound > 0").withColumn("n", F.row_number().over(first)).where(
        F.col("n") <= k).select("item", "doc_id")
    scored = _scores(docs, likely, query)
    place = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    # One number for each item.
    kth = {row.item: row.score for row in scored.withColumn("n", F.row_number().over(place)).where(F.col("n") == k).collect()}
    least = np.array([kth.get(i, 1) for i in range(len(listed))])

    def open_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every pair whose bound reaches the k-th best score known."""
        for doc_ids, found in _bounds(batches, query, k):
            item, column = np.nonzero(found >= least[:, None])
            yield _pairs(item, doc_ids[column], found[item, column])

    answers = _scores(docs, signatures.mapInArrow(open_pairs, pairs).select("item", "doc_id"), query)
    names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(listed)],
                                  f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
    ranked = answers.where("score > 0").withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
    return ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")


def _bounds(batches: Iterator[pa.RecordBatch], query: Query, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and bounds of each block.

    Equal texts have equal scores, so none of them can be among the k best
    behind k copies with smaller ids; those are left out.
    """
    for batch in batches:
        for i in range(batch.num_rows):
            doc_ids = batch.column("doc_ids")[i].values.to_numpy(zero_copy_only=False)
            sizes = batch.column("sizes")[i].values.to_numpy()
            found = bounds(query, sizes, batch.column("width")[i].as_py(), batch.column("slices")[i].as_buffer())
            may_rank = batch.column("copies")[i].values.to_numpy() < k
            yield doc_ids[may_rank], found[:, may_rank]


def _pairs(item: np.ndarray, doc_ids: np.ndarray, bound: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"item": item.astype(np.int32), "doc_id": doc_ids, "bound": bound})


def _scores(docs: DataFrame, pairs: DataFrame, query: Query) -> DataFrame:
    """(item, doc_id, score), exact, of the pairs; texts that no pair names are not read into Python."""
    asked = pairs.groupBy("doc_id").agg(F.collect_set("item").alias("items"))
    rows = docs.join(asked, "doc_id").select("doc_id", F.col("text").cast("binary").alias("text"), "items")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, _, number, items = query
        for batch in batches:
            found, which, scores = [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                words = terms(text or b"")
                count = Counter(number[word] for word in words if word in number)
                for item in batch.column("items")[row].as_py():
                    numbers, weights = items[item]
                    both = [(w, count[n]) for n, w in zip(numbers.tolist(), weights.tolist(), strict=True) if n in count]
                    found.append(row)
                    which.append(item)
                    scores.append(corpus.score(both, len(words)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(which, pa.int32()), batch.column("doc_id").take(pa.array(found, pa.int64())), pa.array(scores, pa.int64())],
                names=["item", "doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scored, f"item int, doc_id {id_type}, score long")
