"""The cheapest edits that give a conversation alternating turns.

A repaired conversation is empty or an optional system turn and then pairs of a
user's and an assistant's turn. Each turn is kept, gets another role or is
deleted, and empty turns may be put in anywhere. What matters of the turns so
far is only whose the last one is, so the search carries one cost per such
state, whatever the length of the conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import product
from tempfile import SpooledTemporaryFile

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

# States by the last turn so far: none, system, user, assistant.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
INITIALS = {"u": USER, "a": ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Empty turns that complete a conversation which ends in a state.
TAILS = {EMPTY: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}
# From any state, what another one can go on with costs this much more at most.
CATCH_UP = 7

# Faults of a turn.
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)

STEPS = [INSERT * n + edit for n, edit in product(range(3), KEEP + REROLE + DELETE)]
SPOOLED_BYTES = 1 << 24


@cache
def moves(initial: str, fault: int) -> list[tuple[int, int, int, str]]:
    """(state before, state after, cost, edits) of everything that can happen to a turn."""
    found: dict[tuple[int, int], tuple[int, str]] = {}
    for before in range(4):
        state = before
        for inserted in range(3):
            wanted = FOLLOWS[state]
            edits = [(state, DELETE_COST, DELETE)]
            if fault in (SOUND, TRUNCATED):
                extra = TRUNCATED_COST * (fault == TRUNCATED)
                edits.append((wanted, REROLE_COST + extra, REROLE))
                if INITIALS.get(initial) == wanted:
                    edits.append((wanted, extra, KEEP))
                if initial == "s" and state == EMPTY:
                    edits.append((SYSTEM, extra, KEEP))
            for after, cost, edit in edits:
                way = (cost + INSERT_COST * inserted, INSERT * inserted + edit)
                found[before, after] = min(way, found.get((before, after), way))
            state = wanted
    return [(before, after, *way) for (before, after), way in found.items()]


@cache
def advance(front: tuple[tuple[int, int], ...], initial: str, fault: int) -> tuple[tuple[tuple[int, int], ...], int, bytes]:
    """The states after one more turn, the cost they all share, and how each was reached.

    ``front`` lists (state, cost above the cheapest), those with the ASCII-least
    edits first. Two ways of the same length in turns never have edits of which
    one begins with the other, so this order settles ties for good. States that
    cost too much to win are left out, which leaves few different fronts. Byte i
    names the state before state i and the edits: 9 * state + step.
    """
    ranked = {state: (rank, cost) for rank, (state, cost) in enumerate(front)}
    best: dict[int, tuple[int, int, str, int]] = {}
    for before, after, cost, edits in moves(initial, fault):
        if before in ranked:
            rank, so_far = ranked[before]
            way = (so_far + cost, rank, edits, before)
            best[after] = min(way, best.get(after, way))
    least = min(way[0] for way in best.values())
    alive = {after: way for after, way in best.items() if way[0] <= least + CATCH_UP}
    order = sorted(alive, key=lambda after: alive[after][1:3])
    back = bytes(9 * alive[s][3] + STEPS.index(alive[s][2]) if s in alive else 255 for s in range(4))
    return tuple((s, alive[s][0] - least) for s in order), least, back


class Repair:
    """One conversation: turns go in one by one, then the edits come out, last one first.

    Four bytes for each turn say how its states were reached; a name of ``width``
    bytes for the turn follows. They move from memory to the task's own temporary
    file once a conversation is very long, and are gone when it is finished.
    """

    def __init__(self, width: int = 0) -> None:
        self.width = 4 + width
        self.front: tuple[tuple[int, int], ...] = ((EMPTY, 0),)
        self.cost = 0
        self.n = 0
        self.steps = SpooledTemporaryFile(SPOOLED_BYTES)

    def add(self, initial: str, fault: int, name: bytes = b"") -> None:
        self.front, cost, back = advance(self.front, initial if initial in ("s", "u", "a") else "", fault)
        self.cost += cost
        self.n += 1
        self.steps.write(back + name)

    def _back(self) -> Iterator[bytes]:
        at = self.width * self.n
        while at:
            size = min(at, self.width << 12)
            at -= size
            self.steps.seek(at)
            block = self.steps.read(size)
            for i in range(size - self.width, -1, -self.width):
                yield block[i : i + self.width]

    @staticmethod
    def _after(state: int, inserted: str) -> int:
        for _ in inserted:
            state = FOLLOWS[state]
        return state

    def edits(self) -> Iterator[tuple[int, str, int, bytes]]:
        """(turn, edits before and at it, state after it, name) from the end; the tail's turn is ``n``. Sets ``cost``."""
        extra, _, tail, state = min(
            (cost + INSERT_COST * len(TAILS[state]), rank, TAILS[state], state) for rank, (state, cost) in enumerate(self.front)
        )
        self.cost += extra
        with self.steps:
            yield self.n, tail, self._after(state, tail), b""
            for turn, back in zip(range(self.n - 1, -1, -1), self._back()):
                before, step = divmod(back[state], 9)
                yield turn, STEPS[step], state, back[4:]
                state = before
