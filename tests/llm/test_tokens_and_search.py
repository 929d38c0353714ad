"""Token, chat and search operators against the libraries, brute force and round trips."""

from __future__ import annotations

import os
import zlib
from itertools import pairwise, product
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from spokewise.llm import chat, piece_counts, piece_model, pieces, token_files, topk

TEXTS = [None, "", " ", "  two  spaces ", "tabs\tand\r\nlines\n\n  end\n", "naïve 東京 🎉🎉 x", "a" * 500,
         "1234 it's <|endoftext|> here", "no\xa0break space  x", "same", "same", "word " * 3_000]


def merge_model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def unigram_proto(byte_fallback):
    """A small vocabulary made up for this test."""
    proto = sentencepiece_model_pb2.ModelProto()
    kinds = proto.SentencePiece
    listed = [("<unk>", 0, kinds.UNKNOWN), ("▁", -3, kinds.NORMAL)]
    listed += [(x, -4 - i / 8, kinds.NORMAL) for i, x in enumerate("abcde")]
    # Equal totals on purpose: ab + c and a + bc.
    listed += [("ab", -5, 1), ("bc", -5.25, 1), ("▁a", -4.5, 1), ("abc", -7, 1), ("de", -6, 1), ("▁▁", -5, 1), ("ede", -9, 1)]
    if byte_fallback:
        listed += [(f"<0x{i:02X}>", 0, kinds.BYTE) for i in range(256)]
    for piece, score, kind in listed:
        proto.pieces.add(piece=piece, score=score, type=kind)
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    proto.trainer_spec.byte_fallback = byte_fallback
    proto.normalizer_spec.name = "identity"
    proto.normalizer_spec.remove_extra_whitespaces = False
    return proto


MODELS = {}


def model_and_library(kind):
    if kind not in MODELS:
        if kind == "merge":
            MODELS[kind] = piece_model.read(merge_model()), sentencepiece.SentencePieceProcessor(model_file=merge_model())
        else:
            proto = unigram_proto(kind == "bytes")
            MODELS[kind] = (piece_model.from_proto(proto),
                            sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString()))
    return MODELS[kind]


def test_ids_of_another_text_are_not_lossless():
    model = piece_model.read(merge_model())
    ids = pieces.encode("one two", model)
    assert pieces.lossless("one two", ids, model)
    assert not pieces.lossless("one", ids, model)


@pytest.mark.parametrize("kind", ["merge", "unigram", "bytes"])
@settings(max_examples=300, deadline=None)
@given(text=st.text(st.sampled_from("aaabbbcccddeee   \n.,thinX1é東🎉"), max_size=40))
def test_pieces_equal_the_library(kind, text):
    model, library = model_and_library(kind)
    ids = pieces.encode(text, model)
    assert ids.tolist() == library.encode(text)
    assert sum(piece_counts.count_word(word, model) for word in piece_model.words(text, model)) == len(ids)
    if kind != "unigram":
        assert pieces.decode(ids, model) == text


def test_piece_columns(spark):
    docs = spark.createDataFrame([(i, text, "old") for i, text in enumerate(TEXTS)], "doc_id long, text string, piece_ids string")
    model, library = model_and_library("merge")
    coded = pieces.with_ids(docs, model)
    rows = pieces.to_text(coded, model, F.col("piece_ids")).collect()
    counts = {r.doc_id: r.n_pieces for r in piece_counts.piece_count(docs, model, F.col("text")).collect()}
    for row in rows:
        assert row.piece_ids == (None if row.text is None else library.encode(row.text))
        assert row.decoded == row.text and counts[row.doc_id] == (None if row.text is None else len(row.piece_ids))
    assert pieces.with_ids(docs.where("false"), model).count() == 0


@settings(max_examples=60, deadline=None)
@given(ids=st.lists(st.integers(0, 6), max_size=400), repeat=st.integers(1, 30), data=st.data())
def test_grammar_round_trip(ids, repeat, data):
    ids = np.array(ids * repeat, "<u4")
    packed = token_files.compress(ids, base=7)
    assert token_files.decode(*packed, 7).tolist() == ids.tolist()
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert token_files.decode(*packed, 7, start, stop).tolist() == ids[start:stop].tolist()
    if len(ids) > 2_000:
        assert len(packed[0]) < len(ids) / 2


def test_token_files_hold_the_tokenizers_ids(spark, tmp_path):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    rows = [(10 - i, text) for i, text in enumerate(TEXTS)] + [(None, "nameless")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    token_files.write(docs, f"{tmp_path}/blocks", tokenizer, block_tokens=500)
    got = token_files.read_documents(spark, f"{tmp_path}/blocks").collect()
    library, start, want = Tokenizer.from_str(tokenizer), 0, []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, got), key=lambda row: row[1]) == want
    token_files.write(docs.where("false"), f"{tmp_path}/none", tokenizer)
    assert token_files.read_documents(spark, f"{tmp_path}/none").count() == 0


def test_pieces_of_text_give_the_same_ids():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        state = token_files.new_state(file.read())
    library = Tokenizer.from_str(state.json)

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.sampled_from("ab'ss1  \n\t\r\xa0\x1c.,é東🎉"), max_size=30))
    def same(text):
        assert np.frombuffer(token_files.encode(text, state), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids

    same()


def test_texts_together_give_the_same_ids(monkeypatch):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        state = token_files.new_state(file.read())
    library = Tokenizer.from_str(state.json)
    monkeypatch.setattr(token_files, "BYTES_AT_ONCE", 40)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.text(st.sampled_from("ab'ss1    \n\t\r\xa0\x1c\x85\u2003.,é東🎉"), max_size=20), max_size=8), st.booleans())
    def same(texts, cuts):
        state.cuts = cuts
        got = [np.frombuffer(x, "<u4").tolist() for x in token_files.encode_all(pa.array(texts, pa.string()), state)]
        assert got == [library.encode(text, add_special_tokens=False).ids for text in texts]

    same()


def test_repeated_words_are_encoded_once(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        state = token_files.new_state(file.read())
    seen, encode = [], token_files.encode
    monkeypatch.setattr(token_files, "encode", lambda text, state: seen.append(len(text)) or encode(text, state))
    texts = ["the same few words, again and again" + " and again" * 500] * 20
    assert len({bytes(x) for x in token_files.encode_all(pa.array(texts), state)}) == 1
    assert sum(seen) < 200


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "LEAF_ROWS", 8)
    monkeypatch.setattr(topk, "SHARD_ROWS", 40)
    monkeypatch.setattr(topk, "QUERY_ROWS", 3)
    monkeypatch.setattr(topk, "BLOCK_ROWS", 7)
    rng = np.random.default_rng(3)
    # Coarse values, so that many scores tie.
    vectors = {i: (rng.integers(-2, 3, 6) / 4).tolist() for i in range(300)}
    bad = [(500, None), (520, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (540, [float("nan")] * 6), (560, [float("inf")] * 6), (580, []), (None, [1.0] * 6)]
    short = [(600, [1.0, 0.5]), (601, [0.5, 0.5]), (602, [0.25, 1.0])]
    rows = [*vectors.items(), *bad, *short, (20, vectors[20])]
    table = spark.createDataFrame([(i, v, 1.0) for i, v in rows], "vec_id long, embedding array<float>, score float")
    got = topk.top_k(table, F.col("id") % 20 == 0, k=9, scale=64).collect()
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in vectors.items()}
    want = []
    for query in range(0, 300, 20):
        scores = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:9]
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    # Vectors of another length are compared among themselves.
    want += [(600, 1, 601, 3072), (600, 2, 602, 3072)]
    assert sorted(map(tuple, got)) == want
    assert topk.top_k(table.where("false"), F.col("id") % 20 == 0).count() == 0
    few = topk.top_k(table.where("vec_id < 3"), F.col("id") == 0).collect()
    assert [r.rank for r in sorted(few, key=lambda r: r.rank)] == [1, 2]


def test_chat_roles_and_canonical_form(spark):
    # Chats made up for this test, in three ways to mark speakers.
    styles = [("User: ", "Assistant: "), ("### Human:\n", "### Bot:\n"), ("<|me|> ", "<|it|> ")]
    rows = []
    for i in range(90):
        lines, states = [], []
        for turn in range(4):
            role = ("user", "assistant")[turn % 2]
            block = f"{styles[i % 3][turn % 2]}text {i} of turn {turn}\nand more".split("\n")
            lines += block
            states += [role + "+"] + [role] * (len(block) - 1)
        rows.append((i, "\n".join(lines), states))
    table = spark.createDataFrame(rows, "conv_id long, transcript string, line_states array<string>")
    model = chat.learn(table.where("conv_id % 4 != 2"))
    for row in table.select("conv_id", chat.parse(model, F.col("transcript")).alias("p")).collect():
        assert [(t.role, t.text) for t in row.p.turns] == [
            (("user", "assistant")[turn % 2], f"text {row.conv_id} of turn {turn}\nand more") for turn in range(4)]
    odd = spark.createDataFrame([(None,), ("",), ("User: <|user|> x",)], "t string").select(
        chat.parse(model, F.col("t")).alias("p")).collect()
    assert odd[0].p.turns is None and odd[1].p.turns == [] and "< |user|>" in odd[2].p.chat
    nothing = chat.learn(table.where("false"))
    assert [t["role"] for t in chat.turns("a\nb", nothing)] == ["system"]


def test_chat_path_is_the_best_of_all_and_no_marker_is_forgotten(spark):
    # Chats made up for this test; every speaker has a long name of their own.
    names = [f"speaker number {i} from a town with a rather long name" for i in range(1_500)]
    rows = [(i, f"{name}: hello {i}\nBot: what is it?\nmore", ["user+", "assistant+", "assistant"], "x") for i, name in enumerate(names)]
    table = spark.createDataFrame(rows + rows[:1], "conv_id long, transcript string, line_states array<string>, value string")
    model = chat.learn(table)
    found = table.withColumn("parsed", chat.parse(model, F.col("transcript"))).collect()
    assert len(found) == 1_501 and all(
        [tuple(t) for t in row.parsed.turns] == [("user", f"hello {row.conv_id}"), ("assistant", "what is it?\nmore")] for row in found)
    lines = ["Bot: so?", "", f"{names[7]}: yes", "and more"]
    features = chat._described(lines)

    def chance(path):
        states = [chat.STATES.index(state) for state in path]
        shown = sum(known.get(x, other)[state] for state, line in zip(states, features, strict=True)
                    for x, known, other in zip(line, model.shown, model.unseen, strict=True))
        return shown + model.start[states[0]] + sum(model.follow[a, b] for a, b in pairwise(states))

    assert chance(chat.line_states(lines, model)) == pytest.approx(max(map(chance, product(chat.STATES, repeat=len(lines)))))
    long = f"{names[7]}: " + "word " * 200_000 + " " * 200_000 + "\n" + "x\n" * 20_000
    assert chat.turns(long, model)[0]["role"] == "user"
