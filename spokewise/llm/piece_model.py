"""What a SentencePiece model file says: pieces, scores and how they join.

The segmenters walk a word once. An Aho-Corasick automaton reports, at each
position, every piece that ends there, longest first. Models of two kinds
differ in which of them stays:

* unigram models: the piece with the best total score; of equal totals the
  longest piece;
* merge (BPE) models: the piece that the merges themselves would leave there.
  It is the only one that does not merge otherwise when joined to the piece
  before it. Adding up the scores of a merge model would give other pieces
  than the tokenizer does, since they are merge ranks, not probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import pairwise
from types import SimpleNamespace

import ahocorasick

from spokewise.llm.word_cache import new_cache, recall

SPACE = "▁"
#: A space belongs to the word after it. No piece spans the end of a word.
WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
LETTER = re.compile(r"[^\W\d_]")
#: For models without a piece that joins letters to anything but a space before them.
LETTERS_APART = re.compile(rf"{SPACE}*(?:[^\W\d_]+|(?:(?!{SPACE})[\W\d_])+)|{SPACE}+")
#: Added to the worst score for a character that no piece covers.
UNKNOWN_PENALTY = 10
JOINS_KEPT = 500_000


def read(path: str) -> SimpleNamespace:
    """Load a model on the driver, as plain data that can be broadcast."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        proto.ParseFromString(file.read())
    return from_proto(proto)


def from_proto(proto) -> SimpleNamespace:
    kinds = proto.SentencePiece
    rules = proto.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
        raise ValueError("only models that leave the text as it is are supported")
    if any(p.type == kinds.USER_DEFINED or SPACE in p.piece.lstrip(SPACE) for p in proto.pieces):
        raise ValueError("pieces set by users and pieces of several words are not supported")
    scores = {p.piece: p.score for p in proto.pieces if p.type == kinds.NORMAL}
    mixed = any(a != SPACE and bool(LETTER.match(a)) != bool(LETTER.match(b)) for piece in scores for a, b in pairwise(piece))
    spelled = any(p.type == kinds.BYTE for p in proto.pieces)
    automaton = ahocorasick.Automaton()
    for i, p in enumerate(proto.pieces):
        if p.type == kinds.NORMAL:
            automaton.add_word(p.piece, (len(p.piece), i))
    automaton.make_automaton()
    return SimpleNamespace(
        pieces=[p.piece for p in proto.pieces],
        bytes={int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE},
        unknown=next(i for i, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN),
        characters={piece for piece in scores if len(piece) == 1},
        scores=scores, score_of=[p.score for p in proto.pieces], unknown_score=min(scores.values()) - UNKNOWN_PENALTY, automaton=automaton,
        unigram=proto.trainer_spec.model_type == proto.trainer_spec.UNIGRAM,
        prefix=SPACE if rules.add_dummy_prefix else "",
        # Without byte pieces a run of unknown characters is one id, whatever they are.
        word_pattern=LETTERS_APART if spelled and not mixed else WORDS,
        # Filled by the workers; what is broadcast stays with a worker between tasks.
        words={}, joins={})


def words(text: str, model: SimpleNamespace) -> list[str]:
    return model.word_pattern.findall(model.prefix + text.replace(" ", SPACE)) if text else []


def ending_pieces(word: str, model: SimpleNamespace) -> Iterable[tuple[int, tuple[int, int]]]:
    """(last character, (length, id)) of all pieces in a word, by end and then longest first.

    A character that is no piece stands for itself, as -1 - its code point.
    """
    found = model.automaton.iter(word)
    if model.characters.issuperset(word):
        return found
    alone = [(i, (1, -1 - ord(character))) for i, character in enumerate(word) if character not in model.scores]
    return sorted([*found, *alone], key=lambda match: (match[0], -match[1][0]))


def merged(text: str, scores: dict[str, float]) -> list[str]:
    """The pieces that merges leave: best score first, then leftmost."""
    parts = list(text)
    while True:
        ranks = [(-scores[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in scores]
        if not ranks:
            return parts
        i = min(ranks)[1]
        parts[i:i + 2] = [parts[i] + parts[i + 1]]


def stay_apart(left: int, right: int, model: SimpleNamespace) -> bool:
    """Whether merges leave these two pieces side by side; notes it in model.joins."""
    if len(model.joins) >= JOINS_KEPT:
        model.joins.clear()
    parts = [chr(-1 - piece) if piece < 0 else model.pieces[piece] for piece in (left, right)]
    known = model.joins[(left << 32) + right] = merged("".join(parts), model.scores) == parts
    return known


def remember(word_list: list[str], model: SimpleNamespace, compute) -> dict:
    """What ``compute`` says of each of ``word_list``; the worker keeps it for later texts."""
    cache = model.words.setdefault(compute.__name__, new_cache())
    return recall(cache, word_list, lambda new: {word: compute(word, model) for word in new})
