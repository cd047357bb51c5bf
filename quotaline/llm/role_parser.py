"""The cheapest edits that make a sequence of chat roles follow a grammar.

A generalised LR parser reads the turns with a graph-structured stack: where
the grammar or an edit leaves a choice the stack forks, forks share what lies
beneath, and forks whose stacks become equal merge into the one with the
cheapest edits, compared by cost and then by the edits themselves.
"""

from __future__ import annotations

# Initials of roles: a conversation is empty, or an optional system turn and pairs of a user's and an assistant's turn.
CHAT = (
    ("all", ("talk",)), ("talk", ()), ("talk", ("head", "pairs")), ("head", ()), ("head", ("s",)),
    ("pairs", ("pair",)), ("pairs", ("pairs", "pair")), ("pair", ("u", "a")),
)

DELETE, INSERT, KEEP, REROLE = "DIKR"


class Automaton:
    """LR(0) states of a grammar: the moves of each by symbol, and the rules it can reduce as (left side, length)."""

    def __init__(self, rules: tuple[tuple[str, tuple[str, ...]], ...]):
        self.rules, self.moves, self.reduces = rules, [], []
        states = [self._closed({(0, 0)})]
        for items in states:
            after: dict[str, set] = {}
            for rule, dot in items:
                if dot < len(rules[rule][1]):
                    after.setdefault(rules[rule][1][dot], set()).add((rule, dot + 1))
            self.reduces.append([(rules[r][0], dot) for r, dot in items if r and dot == len(rules[r][1])])
            self.moves.append({})
            for symbol, kernel in after.items():
                state = self._closed(kernel)
                if state not in states:
                    states.append(state)
                self.moves[-1][symbol] = states.index(state)

    def _closed(self, items: set[tuple[int, int]]) -> frozenset:
        found = list(items)
        for rule, dot in found:
            expected = self.rules[rule][1][dot : dot + 1]
            found += [(n, 0) for n, (left, _) in enumerate(self.rules) if (left,) == expected and (n, 0) not in found]
        return frozenset(found)


class RoleRepair:
    """Finds the cheapest edits of turns that are read one by one.

    A stack is a pair of its top state and the stack beneath.  Costs are those of
    giving a turn another role, deleting it, inserting one, and of any turn that
    stays although it is flawed.  Only ``insertable`` roles are inserted or given.
    """

    def __init__(self, rules=CHAT, insertable: str = "ua", rerole: int = 3, delete: int = 4, insert: int = 3, flawed: int = 3):
        self.lr, self.insertable = Automaton(rules), insertable
        self.rerole, self.delete, self.insert, self.flawed = rerole, delete, insert, flawed
        self._reach: dict[tuple, dict[tuple, tuple[int, str]]] = {}
        self._done = (self.lr.moves[0][rules[0][1][0]], (0, None))

    def start(self) -> dict[tuple, tuple[int, str]]:
        """Every stack before the first turn, with its cost and edits."""
        return self._between((0, None))

    def _between(self, stack: tuple) -> dict[tuple, tuple[int, str]]:
        """The stacks that reductions and insertions lead to from ``stack`` without reading a turn."""
        if stack not in self._reach:
            best, todo = {stack: (0, "")}, [stack]
            for top in todo:
                cost, edits = best[top]
                steps = []
                for left, size in self.lr.reduces[top[0]]:
                    below = top
                    for _ in range(size):
                        below = below[1]
                    steps.append(((self.lr.moves[below[0]][left], below), (cost, edits)))
                for role in self.insertable:
                    if role in self.lr.moves[top[0]]:
                        steps.append(((self.lr.moves[top[0]][role], top), (cost + self.insert, edits + INSERT)))
                for new, price in steps:
                    if new not in best or price < best[new]:
                        best[new] = price
                        todo.append(new)
            self._reach[stack] = best
        return self._reach[stack]

    def read(self, stacks: dict, role: str, flawed: bool = False, unusable: bool = False) -> dict[tuple, tuple[int, str]]:
        """The stacks after one more turn; an ``unusable`` one must be deleted.

        Of two equally cheap sequences of edits for the same turns, neither is the
        beginning of the other, as each further insertion costs.  So the order of
        two forks that merge is the order of whatever both go on to.
        """
        after: dict[tuple, tuple[int, str]] = {}
        for stack, (cost, edits) in stacks.items():
            steps = [(stack, cost + self.delete, edits + DELETE)]
            if not unusable:
                stay = cost + self.flawed * flawed
                for symbol, state in self.lr.moves[stack[0]].items():
                    if symbol == role:
                        steps.append(((state, stack), stay, edits + KEEP))
                    elif symbol in self.insertable:
                        steps.append(((state, stack), stay + self.rerole, edits + REROLE))
            for new, cost_now, edits_now in steps:
                if new not in after or (cost_now, edits_now) < after[new]:
                    after[new] = cost_now, edits_now
        merged: dict[tuple, tuple[int, str]] = {}
        for stack, (cost, edits) in after.items():
            for new, (more, inserted) in self._between(stack).items():
                price = cost + more, edits + inserted
                if new not in merged or price < merged[new]:
                    merged[new] = price
        return merged

    def best(self, stacks: dict) -> tuple[int, str]:
        """Cost and edits of the cheapest repair of all turns read."""
        return stacks[self._done]
