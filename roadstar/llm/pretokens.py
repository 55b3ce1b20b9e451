"""Pre-tokenisation for byte-level BPE without a regular expression.

The split pattern is

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Each character has a class, and each class is a transition function over the
states of a small automaton. The composition of functions is associative, so
the state after every character comes from a scan that doubles its reach with
each pass over the whole array. The automaton forgets what lies more than a
few characters back, which ends the scan after two or three passes.
"""

from __future__ import annotations

import sys
from functools import lru_cache

import numpy as np

# Character classes. The letters that can follow an apostrophe in a contraction stand apart.
LETTER, NUMBER, OTHER, APOSTROPHE, BLANK, WHITE, ENDING, R_OR_V, E, L = range(10)

# States after a character: inside a run, after a blank that the next run may take,
# after an apostrophe that begins a token, inside a contraction, at its end.
IN_LETTERS, IN_NUMBERS, IN_OTHERS, AT_APOSTROPHE, AFTER_BLANK, IN_WHITE, NEEDS_E, NEEDS_L, CLOSED = range(9)

_RUN = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, BLANK: AFTER_BLANK, WHITE: IN_WHITE}


def _step(state: int, kind: int) -> int:
    if kind in _RUN:
        return _RUN[kind]
    if kind == APOSTROPHE:
        return IN_OTHERS if state in (IN_OTHERS, AT_APOSTROPHE, AFTER_BLANK) else AT_APOSTROPHE
    if state == AT_APOSTROPHE:
        return {ENDING: CLOSED, R_OR_V: NEEDS_E, L: NEEDS_L, E: IN_LETTERS}[kind]
    if (state, kind) in ((NEEDS_E, E), (NEEDS_L, L)):
        return CLOSED
    return IN_LETTERS


@lru_cache(maxsize=1)
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Composition table, value at the closed state, and whether constant, of all functions.

    The first ten functions are those of the classes; the table is closed
    under composition: ``table[later, earlier]``.
    """
    functions = [tuple(_step(s, kind) for s in range(9)) for kind in range(10)]
    index = {}
    for f in functions:
        index.setdefault(f, len(index))
    assert len(index) == 10
    functions += [(s,) * 9 for s in range(9) if (s,) * 9 not in index]
    index = {f: i for i, f in enumerate(functions)}
    grown = True
    while grown:
        grown = False
        for later in list(functions):
            for earlier in list(functions):
                f = tuple(later[s] for s in earlier)
                if f not in index:
                    index[f] = len(functions)
                    functions.append(f)
                    grown = True
    n = len(functions)
    table = np.array([[index[tuple(a[s] for s in b)] for b in functions] for a in functions], np.uint8)
    assert n < 256
    return table, np.array([f[CLOSED] for f in functions], np.uint8), np.array([len(set(f)) == 1 for f in functions])


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    import regex

    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    points = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\p{White_Space}+", WHITE)):
        for run in regex.finditer(pattern, points):
            first, last = ord(run[0][0]), ord(run[0][-1])
            table[first : last + 1] = kind
    table[ord(" ")] = BLANK
    table[ord("'")] = APOSTROPHE
    for kind, letters in ((ENDING, "stmd"), (R_OR_V, "rv"), (E, "e"), (L, "l")):
        table[[ord(c) for c in letters]] = kind
    return table


def token_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where pre-tokens start, and the first pre-token of each text.

    `data` holds UTF-8 texts one after another and `offsets` their borders; the
    second result has one entry more than there are texts.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    kind = _classes()[points]
    begins = None if len(points) == len(data) else np.flatnonzero((data & 0xC0) != 0x80)
    heads = np.unique(offsets[:-1][np.diff(offsets) > 0])  # of texts that are not empty
    if begins is not None:
        heads = np.searchsorted(begins, heads)

    compose, closed, constant = _functions()
    n = len(compose)
    scan = kind.copy()
    # A text begins as if a token had just closed, whatever stood before it.
    constants = np.zeros(9, np.uint8)
    for i in np.flatnonzero(constant):
        constants[closed[i]] = i
    scan[heads] = constants[closed[kind[heads]]]
    reach, flat = 1, compose.ravel()
    while reach < len(scan) and not constant[scan].all():
        joined = scan.copy()
        joined[reach:] = flat[scan[reach:].astype(np.uint16) * np.uint16(n) + scan[:-reach]]
        scan, reach = joined, reach * 2
    state = closed[scan]

    before = np.empty_like(state)
    before[0], before[1:] = CLOSED, state[:-1]
    before[heads] = CLOSED
    start = _STARTS[before.astype(np.uint16) * 10 + kind]
    # The first letter of 're, 've and 'll starts a token only if the contraction stays open.
    pending = np.flatnonzero(((state == NEEDS_E) | (state == NEEDS_L))[:-1] & (state[1:] == CLOSED))
    start[pending] = False
    # The last blank or white character before a word is a token of its own or joins the word.
    white = (kind == BLANK) | (kind == WHITE)
    last = white[:-1] & ~white[1:]
    last[heads[heads > 0] - 1] = False
    start[:-1] |= last
    found = np.flatnonzero(start)
    places = found if begins is None else begins[found]
    return places, np.searchsorted(places, offsets)


def _starts() -> np.ndarray:
    """Whether a character of a class starts a token after a state, as state * 10 + class."""
    table = np.ones((9, 10), bool)
    letters = [LETTER, ENDING, R_OR_V, E, L]
    for state in (IN_LETTERS, NEEDS_E, NEEDS_L, AFTER_BLANK):
        table[state, letters] = False
    table[AT_APOSTROPHE, ENDING] = False
    table[[IN_NUMBERS, AFTER_BLANK], NUMBER] = False
    for state in (IN_OTHERS, AT_APOSTROPHE, AFTER_BLANK):
        table[state, [OTHER, APOSTROPHE]] = False
    for state in (AFTER_BLANK, IN_WHITE):
        table[state, [BLANK, WHITE]] = False
    return table.ravel()


_STARTS = _starts()
