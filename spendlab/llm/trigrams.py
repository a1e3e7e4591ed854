"""The trigrams that any match of a regular expression must contain."""

from __future__ import annotations

import re._constants as op
import re._parser as parser
from itertools import product

#: A part of a pattern with more possible strings than this counts as unknown.
MOST_STRINGS = 64

#: A query in conjunctive form: every clause needs one of its alternatives, and an alternative all its trigrams.
Query = frozenset[frozenset[frozenset[str]]]


def _strings(node: tuple) -> set[str] | None:
    """All strings that a piece of a pattern can match, or None if there are too many to list."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.AT:
        return {""}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is op.SUBPATTERN:
        return _sequence(value[-1])
    if kind is op.BRANCH:
        options = [_sequence(x) for x in value[1]]
        return None if None in options else set().union(*options)
    if kind is op.MAX_REPEAT and value[1] != op.MAXREPEAT and value[1] <= 4:
        once = _sequence(value[2])
        if once is not None and len(once) ** value[1] <= MOST_STRINGS:
            return {"".join(x) for n in range(value[0], value[1] + 1) for x in product(once, repeat=n)}
    return None


def _sequence(nodes: object) -> set[str] | None:
    found = {""}
    for node in nodes:
        own = _strings(node)
        if own is None or len(found) * len(own) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in own}
    return found


def _clause(strings: set[str]) -> frozenset[frozenset[str]] | None:
    """One alternative per string; None if a string is too short to have a trigram."""
    options = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
    if frozenset() in options:
        return None
    return frozenset(x for x in options if not any(y < x for y in options))


def trigram_query(pattern: str) -> Query:
    """Clauses of lower-case trigrams that every text with a match fulfils.

    Consecutive parts whose strings can be listed are joined before they are
    cut into trigrams. An empty query means that the pattern has no mandatory
    trigram, so that every text has to be searched.
    """
    clauses, run = set(), {""}
    for node in [*parser.parse(pattern), None]:
        own = None if node is None else _strings(node)
        if own is not None and len(run) * len(own) <= MOST_STRINGS:
            run = {a + b for a in run for b in own}
            continue
        clauses.add(_clause(run))
        run = own or {""}
    clauses.add(_clause(run))
    return frozenset(c for c in clauses if c)
