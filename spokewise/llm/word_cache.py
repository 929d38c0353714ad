"""What a worker has computed for words lately.

Common words stay for good and memory stays bounded: new words enter the young
generation; when it is full it becomes the old one, and a word of the old one
that turns up again moves back. Long words are never kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from types import SimpleNamespace

#: Words in each generation: some 200 bytes a word.
GENERATION = 400_000
CACHED_CHARS = 64


def new_cache() -> SimpleNamespace:
    """An empty cache, plain data that can be broadcast."""
    return SimpleNamespace(young={}, old={})


def recall(cache: SimpleNamespace, found: Iterable[str], compute: Callable[[list[str]], dict],
           generation: int = GENERATION) -> dict:
    """A dict that holds every word of ``found``; ``compute`` makes what is missing."""
    if len(cache.young) >= generation:
        cache.young, cache.old = {}, cache.young
    young, old, missing = cache.young, cache.old, []
    for word in set(found).difference(young):
        if word in old:
            young[word] = old[word]
        else:
            missing.append(word)
    if not missing:
        return young
    made = compute(missing)
    if max(map(len, missing)) <= CACHED_CHARS:
        young.update(made)
        return young
    young.update((word, value) for word, value in made.items() if len(word) <= CACHED_CHARS)
    return {word: made[word] if word in made else young[word] for word in set(found)}
