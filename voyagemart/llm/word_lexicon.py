"""A read-only lexicon: words with numbers, as a minimal acyclic transducer in one mapped file.

Words that begin alike share their first states and words that end alike share their last ones. Each
arc has an output, and the outputs along a word add up to the word's number. Token ids lie in a list
by that number. All of it is a single array on disk, which the Python workers of a machine map
instead of loading it, so they share one copy.
"""

from __future__ import annotations

import io
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from voyagemart.llm import word_arrays as wa

#: One section each: arcs (256 * state + byte, ascending), the states they lead to, their outputs,
#: whether a word ends in a state, the first state, the ends of each word's ids, and the ids.
SECTIONS = 7


def minimal_states(words: Sequence[bytes]) -> list[tuple[bool, tuple[tuple[int, int], ...]]]:
    """States of the smallest automaton that accepts exactly ``words``, which ascend without
    repeats. A state says whether a word ends there and lists its arcs as (byte, state); arcs lead to
    earlier states, and the last state is the first one of every word."""
    known: dict[tuple[bool, tuple[tuple[int, int], ...]], int] = {}
    path: list[list] = [[False, []]]  # states of the current word, still open to more arcs
    previous = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            ends, arcs = path.pop()
            state = known.setdefault((ends, tuple(arcs)), len(known))
            path[-1][1].append((previous[len(path) - 1], state))

    for word in words:
        shared = next((k for k, (a, b) in enumerate(zip(previous, word, strict=False)) if a != b), min(len(previous), len(word)))
        close(shared)
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] = True
        previous = word
    close(0)
    ends, arcs = path[0]
    return [*known, (ends, tuple(arcs))]


def compile_lexicon(words: Sequence[bytes], ids: Sequence[Sequence[int]]) -> bytes:
    """The lexicon file of ``words``, which ascend without repeats, with the ids of each."""
    states = minimal_states(words)
    reach: list[int] = []  # words that can still be completed from each state
    arcs, to, outputs = [], [], []
    for state, (ends, leads) in enumerate(states):
        passed = int(ends)
        for byte, target in leads:
            arcs.append(256 * state + byte)
            to.append(target)
            outputs.append(passed)
            passed += reach[target]
        reach.append(passed)
    id_ends = np.cumsum([0, *map(len, ids)])
    sections = [arcs, to, outputs, [ends for ends, _ in states], [len(states) - 1], id_ends, [i for x in ids for i in x]]
    heads = np.cumsum([SECTIONS + 1, *map(len, sections)])
    out = io.BytesIO()
    np.save(out, np.concatenate([heads, *sections]).astype(np.int32))
    return out.getvalue()


class Lexicon:
    """A lexicon file, mapped into memory."""

    def __init__(self, path: str):
        data = np.load(path, mmap_mode="r")
        parts = (data[a:b] for a, b in zip(data[:SECTIONS], data[1 : SECTIONS + 1], strict=True))
        self.arcs, self.to, self.outputs, self.ends, (self.first,), self.id_ends, self.ids = parts

    def numbers(self, words: pa.Array) -> np.ndarray:
        """Number of each word, or -1 for words that the lexicon lacks. All words take a step at a time."""
        data, offsets = wa.text_bytes(words)
        out = np.full(len(words), -1)
        at = np.flatnonzero(np.diff(offsets))
        place, stop = offsets[at], offsets[at + 1]
        state, number = np.full(len(at), self.first, np.int32), np.zeros(len(at), np.int32)
        while len(at) and len(self.arcs):
            wanted = 256 * state + data[place]
            arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            known = self.arcs[arc] == wanted
            arc, at, place, stop = arc[known], at[known], place[known] + 1, stop[known]
            state, number = self.to[arc], number[known] + self.outputs[arc]
            done = place == stop
            whole = done & (self.ends[state] == 1)
            out[at[whole]] = number[whole]
            at, place, stop, state, number = (x[~done] for x in (at, place, stop, state, number))
        return out
