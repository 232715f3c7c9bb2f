"""A word list compiled into a minimal acyclic automaton that maps each word to its token ids.

States that accept the same endings are shared, so the automaton stays small.
It works as a transducer with number outputs: every arc carries how many
listed words come before those it leads to, and the sum along a word's path is
the word's place in sorted order, which points to its ids.  All parts lie in
one block of 32-bit integers, followed by the arcs' bytes, that readers map into
memory and walk in place.
"""

from __future__ import annotations

import mmap
import struct

import numpy as np

# Header: number of states, arcs, words and ids.
_HEADER = struct.Struct("<4i")
# First bytes of a word whose state readers remember.
_HEAD = 4


def compile_lexicon(entries: dict[str, list[int]]) -> bytes:
    """The automaton of ``entries`` (word to token ids) as bytes."""
    words = sorted((w.encode("utf-8"), ids) for w, ids in entries.items())
    register: dict[tuple, int] = {}
    states: list[tuple] = []

    def frozen(node: list) -> int:
        """The shared state equal to ``node``, whose children are frozen already."""
        key = (node[0], tuple(node[1]))
        if key not in register:
            register[key] = len(states)
            states.append(key)
        return register[key]

    # Words come sorted, so only the last word's path can still grow: [accepts, [(byte, state), ...]] per depth.
    path: list[list] = [[False, []]]
    last = b""

    def close(depth: int) -> None:
        while len(path) - 1 > depth:
            node = path.pop()
            path[-1][1].append((last[len(path) - 1], frozen(node)))

    for word, _ in words:
        common = 0
        while common < min(len(word), len(last)) and word[common] == last[common]:
            common += 1
        close(common)
        path.extend([False, []] for _ in range(len(word) - common))
        path[-1][0] = True
        last = word
    close(0)
    root = frozen(path[0])

    size = np.zeros(len(states), dtype=np.int64)
    first_arc, accepts, labels, targets, skips = [0], [], [], [], []
    for k, (accept, arcs) in enumerate(states):  # children come before parents
        below = int(accept)
        for label, target in arcs:
            labels.append(label)
            targets.append(target)
            skips.append(below)
            below += int(size[target])
        size[k] = below
        accepts.append(int(accept))
        first_arc.append(len(labels))
    ids = [i for _, tokens in words for i in tokens]
    ends = np.concatenate([[0], np.cumsum([len(tokens) for _, tokens in words])]) if words else [0]
    body = [[root], first_arc, accepts, targets, skips, ends, ids]
    return _HEADER.pack(len(states), len(labels), len(words), len(ids)) + b"".join(np.asarray(x, dtype="<i4").tobytes() for x in body) + bytes(labels) + bytes(-len(labels) % 4)


class Lexicon:
    """Reader of a compiled word list, mapped from a file."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self._map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        cells = memoryview(self._map).cast("i")
        states, arcs, words, ids = cells[:4]
        at = 4
        parts = []
        for n in (1, states + 1, states, arcs, arcs, words + 1, ids):
            parts.append(cells[at : at + n])
            at += n
        root, self._first, self._accepts, self._targets, self._skips, self._ends, self._ids = parts
        self._root = root[0]
        self._labels = 4 * at
        self._heads: dict[bytes, tuple[int, int] | None] = {}

    def _walk(self, state: int, place: int, spelled: bytes) -> tuple[int, int] | None:
        """The state that the bytes lead to and the listed words passed by, or None if no listed word goes on so."""
        first, labels, find = self._first, self._labels, self._map.find
        for k in range(len(spelled)):
            arc = find(spelled[k : k + 1], labels + first[state], labels + first[state + 1]) - labels
            if arc < 0:
                return None
            place += self._skips[arc]
            state = self._targets[arc]
        return state, place

    def get(self, word: str) -> list[int] | None:
        """The word's token ids, or None if it isn't listed."""
        spelled = word.encode("utf-8")
        head = spelled[:_HEAD]
        if head not in self._heads:
            self._heads[head] = self._walk(self._root, 0, head)
        found = self._heads[head] and self._walk(*self._heads[head], spelled[_HEAD:])
        if not found or not self._accepts[found[0]]:
            return None
        place = found[1]
        return self._ids[self._ends[place] : self._ends[place + 1]].tolist()
