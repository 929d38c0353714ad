"""Token ids on disk, compressed by a Re-Pair grammar.

Documents are put in ascending order of their ids, tokenized, and written in
blocks. In a block, pairs of neighbouring ids that occur often are replaced by
new symbols, again and again; the pairs behind the new symbols are the block's
rules. Each symbol's expansion length is stored too, so any range of tokens is
decoded from the few symbols that cover it.

Files are Parquet, one row per block, so writes are committed as a whole and
any store that Spark reaches will do. Columns: shard and block (their order is
the order of the tokens), doc_ids, doc_ends (tokens up to the end of each
document in the block), n_tokens, base (the first new symbol), rules (two
symbols for each new one), lengths (tokens behind each new symbol) and symbols.
The last three are little-endian unsigned 32-bit integers.

A null text is an empty one; every document ends with ``end_id``, so none is
without tokens. Null ids come first, and rows that share an id are ordered by
their text. An empty table gives no block. Other columns are left out.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.llm.word_cache import new_cache, recall

BLOCK_TOKENS = 1_000_000
#: Rounds end when one shortens the block by less than this share.
LEAST_GAIN = 0.005
#: A pair gets a symbol if it is replaced so often in a block.
FREQUENT = 8
COUNTER_BITS = 21
#: The tokenizer never joins text across the start of white space, nor letters to
#: the punctuation after them, so text can be cut there and the ids of a piece
#: kept. Other white space than these four kinds is left to the tokenizer.
PIECES = re.compile(r"[ \t\n\r]*(?:[^\W\d_]++(?=[.,;:!?])|[^ \t\n\r]+)|[ \t\n\r]+")
OTHER_SPACE = re.compile(r"[^\S \t\n\r]")
#: Text without any of this can be cut before each space: every space starts a word.
#: The second part is what `OTHER_SPACE` finds, in the syntax of Arrow's expressions.
LOOSE_SPACE = (r" (?:[ \t\n\r]|$)|[\x0b\x0c\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
               r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
PIECES_AT_ONCE = 1_000
#: Text whose distinct words are looked up together.
BYTES_AT_ONCE = 16_000_000
BLOCK_SCHEMA = ("shard int, block int, doc_ids array<{id}>, doc_ends array<long>, n_tokens long, base long, "
                "rules binary, lengths binary, symbols binary")


def compress(ids: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(symbols, rules, lengths) for ids below ``base``.

    A round counts all pairs, replaces those that are more frequent than both
    pairs they overlap with, and gives a symbol to each pair replaced often
    enough. Rounds go on while they shorten the block noticeably. Counting is by hash; the symbols are by the pairs themselves.
    """
    symbols = ids.astype(np.uint64)
    rules, lengths = [np.zeros((0, 2), np.uint64)], np.ones(0, np.int64)
    while len(symbols) >= 2 * FREQUENT:
        pairs = symbols[:-1] << np.uint64(32) | symbols[1:]
        spots = (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)
        often = np.bincount(spots, minlength=1 << COUNTER_BITS)[spots]
        peak = often >= FREQUENT
        peak[1:] &= often[1:] > often[:-1]
        peak[:-1] &= often[:-1] >= often[1:]
        at = np.flatnonzero(peak)
        values, which, count = np.unique(pairs[at], return_inverse=True, return_counts=True)
        kept = count >= FREQUENT
        if not kept.any():
            break
        at, which = at[kept[which]], (np.cumsum(kept) - 1)[which[kept[which]]]
        new = np.stack([values[kept] >> np.uint64(32), values[kept] & np.uint64(0xFFFFFFFF)], axis=1)
        symbols[at] = (base + len(lengths) + which).astype(np.uint64)
        before, symbols = len(symbols), np.delete(symbols, at + 1)
        rules.append(new)
        lengths = np.r_[lengths, expansion_lengths(new, base, lengths).sum(axis=1)]
        if before - len(symbols) < LEAST_GAIN * before:
            break
    return symbols.astype("<u4"), np.concatenate(rules).astype("<u4"), lengths.astype("<u4")


def expansion_lengths(symbols: np.ndarray, base: int, lengths: np.ndarray) -> np.ndarray:
    """Tokens behind each symbol."""
    symbols = symbols.astype(np.int64)
    if not len(lengths):
        return np.ones(symbols.shape, np.int64)
    return np.where(symbols < base, 1, lengths.astype(np.int64)[np.maximum(symbols - base, 0)])


def decode(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, base: int,
           start: int = 0, stop: int | None = None) -> np.ndarray:
    """Tokens ``start`` to ``stop`` of a block; only symbols that cover them are expanded."""
    ends = np.cumsum(expansion_lengths(symbols, base, lengths))
    stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
    first, last = np.searchsorted(ends, [start, stop - 1], side="right")
    skipped = start - (int(ends[first - 1]) if first else 0)
    out = symbols[first:last + 1].astype(np.int64)
    if len(out) > 2 * len(rules) > 0:
        # Expand each rule once and copy it to where it is used; tokens stand for themselves.
        table = np.r_[np.arange(base), expand(np.arange(base, base + len(rules)), rules, base)].astype("<u4")
        sizes = np.r_[np.ones(base, np.int64), lengths]
        count = sizes[out]
        begins = (np.cumsum(sizes) - sizes)[out] - (np.cumsum(count) - count)
        return table[np.repeat(begins, count) + np.arange(count.sum())][skipped:skipped + stop - start]
    return expand(out, rules, base)[skipped:skipped + stop - start].astype("<u4")


def expand(out: np.ndarray, rules: np.ndarray, base: int) -> np.ndarray:
    """Replace symbols by the pairs behind them until only tokens are left."""
    while (pair := out >= base).any():
        place = np.cumsum(1 + pair) - 1 - pair
        longer = np.empty(len(out) + int(pair.sum()), np.int64)
        longer[place] = np.where(pair, 0, out)
        both = rules[out[pair] - base].astype(np.int64)
        longer[place[pair]], longer[place[pair] + 1] = both[:, 0], both[:, 1]
        out = longer
    return out


def new_state(tokenizer_json: str) -> SimpleNamespace:
    """What `encode` needs, to be broadcast; a worker loads the tokenizer when it first needs it.

    Only a tokenizer that splits words at white space and takes the text as it
    is may get a text in pieces; any other gets whole texts.
    """
    rules = json.loads(tokenizer_json)
    split = rules.get("pre_tokenizer") or {}
    cuts = (rules.get("normalizer") is None and split.get("type") == "ByteLevel"
            and split.get("use_regex", True) and not split.get("add_prefix_space", True))
    return SimpleNamespace(json=tokenizer_json, cuts=cuts, tokenizer=None, known=new_cache())


def start_tokenizer(state: SimpleNamespace) -> None:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer
    state.tokenizer = Tokenizer.from_str(state.json)
    vocabulary = state.tokenizer.get_vocab()
    # A byte-level token is spelled with one character for each byte.
    state.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, number in vocabulary.items():
        state.token_bytes[number] = len(token)


def encode_pieces(found: list[str], state: SimpleNamespace) -> dict[str, bytes]:
    """The ids of distinct pieces of text.

    Pieces that start with white space are tokenized in one go, and the ids are
    told apart by the bytes they stand for; this is much faster than one by one.
    """
    def ids(texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in state.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    joined = [piece for piece in found if piece[0] in " \t\n\r" and not piece.isspace()]
    alone = list(set(found).difference(joined))
    coded = {piece: tokens.tobytes() for piece, tokens in zip(alone, ids(alone), strict=True)}
    for start in range(0, len(joined), PIECES_AT_ONCE):
        part = joined[start:start + PIECES_AT_ONCE]
        tokens, = ids(["".join(part)])
        ends = np.searchsorted(np.cumsum(state.token_bytes[tokens]), np.cumsum([len(x.encode()) for x in part])) + 1
        data, ends = tokens.tobytes(), [0, *(4 * ends).tolist()]
        coded.update(zip(part, (data[a:b] for a, b in pairwise(ends)), strict=True))
    return coded


def encode(text: str, state: SimpleNamespace) -> bytes:
    """The tokenizer's ids of a text as little-endian 32-bit integers."""
    if state.tokenizer is None:
        start_tokenizer(state)
    if not state.cuts or OTHER_SPACE.search(text):
        return np.array(state.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    found = PIECES.findall(text)
    known = recall(state.known, found, lambda new: encode_pieces(new, state))
    return b"".join([known[piece] for piece in found])


def encode_all(texts: pa.Array, state: SimpleNamespace) -> Iterator[bytes]:
    """What `encode` gives for each text. Of texts read together, each distinct word is encoded once."""
    parts = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // BYTES_AT_ONCE
    for start, stop in pairwise([0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(texts)]):
        yield from encode_words(texts[start:stop], state)


def encode_words(texts: pa.Array, state: SimpleNamespace) -> Iterator[bytes]:
    """`encode_all` for texts that fit in memory several times."""
    if state.tokenizer is None:
        start_tokenizer(state)
    loose = pc.match_substring_regex(texts, LOOSE_SPACE) if state.cuts else pa.array([True] * len(texts), pa.bool_())
    words = pc.split_pattern(pc.if_else(loose, "", texts), " ")
    later = pc.list_slice(words, 1)  # those after a space
    coded = later.flatten().dictionary_encode()
    distinct = coded.dictionary
    joined = pc.binary_join(pa.LargeListArray.from_arrays([0, len(distinct)], distinct), " ")[0].as_py()
    tokens = np.frombuffer(encode(f" {joined}" if joined else "", state), "<u4")
    sizes = pc.binary_length(distinct).to_numpy().astype(np.int64) + 1
    ends = np.searchsorted(np.cumsum(state.token_bytes[tokens]), np.cumsum(sizes)) + 1
    ids = pa.Array.from_buffers(pa.large_binary(), len(sizes), [
        None, pa.py_buffer(4 * np.r_[0, ends].astype(np.int64)), pa.py_buffer(tokens)]).take(coded.indices)
    offsets = np.frombuffer(ids.buffers()[1], np.int64)[later.offsets.to_numpy()].tolist() if len(ids) else [0] * (len(texts) + 1)
    data = memoryview(ids.buffers()[2] or b"")
    firsts = [PIECES.findall(word) for word in pc.list_element(words, 0).to_pylist()]
    known = recall(state.known, list(chain.from_iterable(firsts)), lambda new: encode_pieces(new, state))
    for text, whole, first, (a, b) in zip(texts, loose.to_pylist(), firsts, pairwise(offsets), strict=True):
        yield encode(text.as_py(), state) if whole else b"".join([*[known[piece] for piece in first], data[a:b]])


def write(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0, id_col: str = "doc_id",
          text_col: str = "text", block_tokens: int = BLOCK_TOKENS) -> None:
    """Tokenize ``docs`` and write the blocks to the new folder ``path``."""
    from tokenizers import Tokenizer

    base = max(end_id + 1, Tokenizer.from_str(tokenizer_json).get_vocab_size())
    shared = docs.sparkSession.sparkContext.broadcast(new_state(tokenizer_json))
    end = np.array([end_id], "<u4").tobytes()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = BLOCK_SCHEMA.format(id=id_type)
    rows = rows.withColumn("tie", F.xxhash64("text"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie", "text")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, coded, size, number = [], [], 0, 0
        for batch in batches:
            for doc_id, found in zip(batch.column("doc_id"), encode_all(batch.column("text"), shared.value), strict=True):
                ids.append(doc_id)
                coded.append(found + end)
                size += len(coded[-1]) // 4
                if size >= block_tokens:
                    yield block(ids, coded, number)
                    ids, coded, size, number = [], [], 0, number + 1
        if ids:
            yield block(ids, coded, number)

    def block(ids: list, coded: list[bytes], number: int) -> pa.RecordBatch:
        ends = np.cumsum([len(x) // 4 for x in coded])
        symbols, rules, lengths = compress(np.frombuffer(b"".join(coded), "<u4"), base)
        return pa.RecordBatch.from_arrays([
            pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([number], pa.int32()),
            pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), pa.array([x.as_py() for x in ids], ids[0].type)),
            pa.array([ends], pa.list_(pa.int64())), pa.array([int(ends[-1])]), pa.array([base]),
            pa.array([rules.tobytes()]), pa.array([lengths.tobytes()]), pa.array([symbols.tobytes()]),
        ], names=[field.split()[0] for field in schema.split(", ")])

    ordered.mapInArrow(blocks, schema).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: doc_id, start, n_tokens and ids_crc32.

    start counts the tokens of all documents before it. Block sizes are summed
    within their shard first, so the sum over everything has one row a shard.
    """
    files = spark.read.parquet(path)
    sizes = files.select("shard", "block", "n_tokens")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.join(shards, "shard").select("shard", "block", (
        F.col("shard_start") + F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))).alias("block_start"))
    id_type = files.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                symbols, rules, lengths = (np.frombuffer(row[name], "<u4") for name in ("symbols", "rules", "lengths"))
                tokens = decode(symbols, rules.reshape(-1, 2), lengths, row["base"])
                ends = np.array(row["doc_ends"])
                starts = np.r_[0, ends[:-1]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], batch.column("doc_ids").type.value_type),
                    pa.array(np.full(len(ends), row["shard"], np.int32)), pa.array(np.full(len(ends), row["block"], np.int32)),
                    pa.array(starts), pa.array(ends - starts),
                    pa.array([zlib.crc32(tokens[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)], pa.int64()),
                ], names=["doc_id", "shard", "block", "offset", "n_tokens", "ids_crc32"])

    found = files.mapInArrow(
        documents, f"doc_id {id_type}, shard int, block int, offset long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["shard", "block"]).select(
        "doc_id", (F.col("block_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
