"""Cheapest edits that turn a conversation's roles into ``(s?(ua)+)?``.

The search goes through the rows once and keeps the best edits for each state
of the pattern. The edits so far are a linked node that later nodes share, so
a step costs no copy of them. Each node also knows its ancestors 1, 2, 4, ...
steps back and a rolling hash of all its letters, which finds the first
difference between two equally cheap sequences in a logarithmic number of steps.
"""

from __future__ import annotations

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
# States that a user turn may follow; an assistant turn follows a user turn only.
BEFORE_USER = (START, SYSTEM, ASSISTANT)
_PRIME, _BASE = (1 << 61) - 1, 0x1F3D5B79A2C4E681


class Edits:
    """A sequence of edit letters: the last one, and links to where it came from."""

    __slots__ = ("letter", "length", "hash", "back")

    def __init__(self, before: Edits | None = None, letter: str = ""):
        self.letter = letter
        if before is None:
            self.length, self.hash, self.back = 0, 0, []
            return
        self.length = before.length + 1
        self.hash = (before.hash * _BASE + ord(letter)) % _PRIME
        self.back = back = [before]
        while len(back[-1].back) >= len(back):
            back.append(back[-1].back[len(back) - 1])

    def upto(self, length: int) -> Edits:
        """The first ``length`` letters."""
        node, steps = self, self.length - length
        while steps:
            jump = steps.bit_length() - 1
            node, steps = node.back[jump], steps - (1 << jump)
        return node

    def text(self) -> str:
        letters, node = [], self
        while node.length:
            letters.append(node.letter)
            node = node.back[0]
        return "".join(reversed(letters))


def _same(a: Edits, b: Edits) -> bool:
    """Whether two sequences of equal length and hash have equal letters; equal beginnings are mostly one node."""
    while a is not b and a.length:
        if a.letter != b.letter:
            return False
        a, b = a.back[0], b.back[0]
    return True


def comes_first(a: Edits, b: Edits) -> bool:
    """Whether the letters of ``a`` sort before those of ``b``."""
    length = min(a.length, b.length)
    x, y = a.upto(length), b.upto(length)
    if x.hash != y.hash:
        for jump in reversed(range(length.bit_length())):
            if jump < len(x.back) and x.back[jump].hash != y.back[jump].hash:
                x, y = x.back[jump], y.back[jump]
        if _same(x.back[0], y.back[0]):
            return x.letter < y.letter
    elif _same(x, y):
        return a.length < b.length
    return a.text() < b.text()  # equal hashes of different letters


Best = dict[int, tuple[int, Edits]]


def _offer(best: Best, state: int, cost: int, before: Edits, letter: str) -> None:
    known = best.get(state)
    if known is None or cost < known[0]:
        best[state] = cost, Edits(before, letter)
    elif cost == known[0]:
        edits = Edits(before, letter)
        if comes_first(edits, known[1]):
            best[state] = cost, edits


def with_inserts(best: Best) -> Best:
    """``best`` after the turns that may be inserted at this place; more than two never pay."""
    out = dict(best)
    for state in BEFORE_USER:
        if state in best:
            _offer(out, USER, best[state][0] + 2, best[state][1], INSERT)
    if USER in out:
        _offer(out, ASSISTANT, out[USER][0] + 2, out[USER][1], INSERT)
    return out


def after_row(best: Best, initial: str, fault: str) -> Best:
    """``best`` after one more row with the first letter ``initial`` of its role.

    ``fault`` is ``b`` (blank), ``d`` (duplicate), ``t`` (truncated) or ``-``.
    """
    out: Best = {}
    for state, (cost, edits) in with_inserts(best).items():
        _offer(out, state, cost + 3, edits, DELETE)
        if fault in "bd":
            continue
        cost += fault == "t"
        if state == START and initial == "s":
            _offer(out, SYSTEM, cost, edits, KEEP)
        following, fitting = (ASSISTANT, "a") if state == USER else (USER, "u")
        _offer(out, following, cost + 2 * (initial != fitting), edits, KEEP if initial == fitting else REROLE)
    return out


def segment_edits(rows: str, state: int) -> Best:
    """The best edits for ``rows`` (two letters a row: initial and fault) that begin in ``state``, by end state."""
    best = {state: (0, Edits())}
    for i in range(0, len(rows), 2):
        best = after_row(best, rows[i], rows[i + 1])
    return best
