"""Online Viterbi decoding that emits and frees path prefixes once they are final (Šrámek et al. 2007).

Each state keeps one survivor path, the best path that ends in it. The paths form a tree of reference-counted back
pointers. A path that no survivor extends is released. Once the root has a single reference left, all survivors share
the same next transition, which is then final and is emitted.
"""

from collections import deque
from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Transition(NamedTuple):
    """A transition to ``state`` with a caller-defined ``label``."""

    state: Hashable
    cost: int
    label: tuple = ()


Transitions = Mapping[Hashable, Sequence[Transition]]


@dataclass(slots=True, eq=False)
class _Node:
    parent: "_Node | None"
    move: Transition | None
    references: int = 1


class SurvivorPaths:
    """Tracks the minimum-cost paths from a ``start`` state.

    Ties are broken at the first transition where the paths differ, however far back: the one listed first wins.
    Survivors are stored and extended in this lexicographic order, so tie-breaking accounts for the complete unresolved
    suffixes without traversing them.

    ``dominance`` holds ``(state, dominant_state, margin)`` triples: any continuation from ``state`` is also possible
    from ``dominant_state`` at an extra cost of at most ``margin``. A survivor whose cost exceeds the dominant state's
    by more than the margin is pruned, since it cannot be optimal and would only delay coalescence.
    """

    def __init__(
        self, start: Hashable, dominance: Sequence[tuple[Hashable, Hashable, int]] = ()
    ):
        self._root = _Node(None, None)
        self._dominance = dominance
        self._alive = {start: (0, self._root)}
        self._unresolved = deque()

    @property
    def unresolved(self) -> int:
        return len(self._unresolved)

    def costs(self) -> list[tuple[Hashable, int]]:
        """Return each survivor's state and cost, in path order."""
        return [(state, cost) for state, (cost, _) in self._alive.items()]

    def advance(self, item, transitions: Transitions) -> list[tuple]:
        """Advance one step and return the newly finalised ``(item, transition)`` pairs."""
        best = {}
        for state, (cost, node) in self._alive.items():
            for transition in transitions.get(state, ()):
                if (
                    transition.state not in best
                    or cost + transition.cost < best[transition.state][0]
                ):
                    best.pop(transition.state, None)
                    best[transition.state] = cost + transition.cost, node, transition
        for state, dominant_state, margin in self._dominance:
            if (
                state in best
                and dominant_state in best
                and best[state][0] > best[dominant_state][0] + margin
            ):
                del best[state]
        prev_survivors, self._alive = self._alive, {}
        for state, (cost, parent, transition) in best.items():
            parent.references += 1
            self._alive[state] = cost, _Node(parent, transition)
        for _, node in prev_survivors.values():
            node.references -= 1
            while node.references == 0:
                node.parent, node = None, node.parent
                node.references -= 1
        self._unresolved.append((item, [node for _, node in self._alive.values()]))
        finalised = []
        while self._unresolved and self._root.references == 1:
            item, nodes = self._unresolved.popleft()
            (self._root,) = (node for node in nodes if node.references)
            self._root.parent = None
            finalised.append((item, self._root.move))
        return finalised

    def decode(
        self, steps: Iterable[tuple[object, Transitions]], end_transitions: Transitions
    ) -> Iterator[tuple]:
        """Yield each item with its transition on the best path.

        ``end_transitions`` must all lead to a single state. The item for that last step is ``None``.
        """
        for item, transitions in steps:
            yield from self.advance(item, transitions)
        yield from self.advance(None, end_transitions)
