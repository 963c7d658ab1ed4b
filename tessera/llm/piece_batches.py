"""Merge dropout for many short words at once.

Each word is a row of symbols with links to its neighbours, and its agenda a row with the
places of its candidate merges by score. In every round, each row takes up its best candidate,
leftmost first among equals, and merges it or, where the word's next bit says so, drops it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SHORT = 32
"""Most characters of a word here; its candidates are no more than twice as many."""
NEVER = np.int32(2**31 - 1)
CHARACTERS = 0x110000


@dataclass
class Pairs:
    """Two symbols that make up a piece: sorted keys, places by score and the pieces' ids.

    ``symbols`` numbers every character: the id of its piece, or ``n`` and its code point. The number
    ``n + CHARACTERS`` stands for the end of a word.
    """

    n: int
    symbols: np.ndarray
    keys: np.ndarray
    places: np.ndarray
    pieces: np.ndarray

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and piece of each pair of symbols; the place is ``NEVER`` if they make up none."""
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.places[at], NEVER), self.pieces[at]


def pair_table(ids: dict[str, int], order: dict[str, int]) -> Pairs:
    """All pairs of symbols that some piece of the vocabulary can be merged from."""
    n = max(ids.values()) + 1
    symbols = np.arange(n, n + CHARACTERS, dtype=np.int32)
    for piece, i in ids.items():
        if len(piece) == 1:
            symbols[ord(piece)] = i

    def number(part: str) -> int | None:
        return int(symbols[ord(part)]) if len(part) == 1 else ids.get(part)

    rows = [(2**63 - 1, int(NEVER), 0)]
    for piece, i in ids.items():
        for cut in range(1, len(piece)):
            left, right = number(piece[:cut]), number(piece[cut:])
            if left is not None and right is not None:
                rows.append((left << 32 | right, order[piece], i))
    keys, places, pieces = (np.array(c) for c in zip(*sorted(rows)))
    return Pairs(n, symbols, keys, places.astype(np.int32), pieces.astype(np.int32))


def merge_rows(characters: np.ndarray, lengths: np.ndarray, dropped: np.ndarray, pairs: Pairs) -> tuple[np.ndarray, np.ndarray]:
    """Symbols left of all words in one array, and how many each word has.

    ``characters`` are the code points of all words, ``lengths`` their numbers, and bit m of
    ``dropped`` turns down the m-th candidate merge that comes up in a word.
    """
    n, width = len(lengths), int(lengths.max(initial=0))
    end = pairs.n + CHARACTERS
    symbols = np.full((n, width + 2), end, np.int32)
    symbols[:, :width][np.arange(width) < lengths[:, None]] = pairs.symbols[characters]
    following = np.tile(np.arange(1, width + 3, dtype=np.int32), (n, 1))
    previous = np.tile(np.arange(-1, width + 1, dtype=np.int32), (n, 1))  # -1 is the last column
    agenda = np.full((n, width + 2), NEVER, np.int32)
    made = np.zeros((n, width + 2), np.int32)
    agenda[:, :-1], made[:, :-1] = pairs.find(symbols[:, :-1], symbols[:, 1:])
    rows, dropped = np.arange(n), dropped.copy()
    while len(rows):
        left = agenda[rows].argmin(axis=1)
        open_rows = agenda[rows, left] != NEVER
        rows, left = rows[open_rows], left[open_rows]
        turned_down = (dropped[rows] & np.uint64(1)).astype(bool)
        dropped[rows] >>= np.uint64(1)
        agenda[rows[turned_down], left[turned_down]] = NEVER
        r, at = rows[~turned_down], left[~turned_down]
        right = following[r, at]
        after, before = following[r, right], previous[r, at]
        piece = made[r, at]
        symbols[r, at], symbols[r, right], agenda[r, right] = piece, end, NEVER
        following[r, at], previous[r, after] = after, at
        agenda[r, at], made[r, at] = pairs.find(piece, symbols[r, after])
        agenda[r, before], made[r, before] = pairs.find(symbols[r, before], piece)
    left_over = symbols != end
    return symbols[left_over], left_over.sum(axis=1)
