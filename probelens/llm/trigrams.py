"""Boolean trigram queries: what three-character strings a text must hold to match a pattern."""

from __future__ import annotations

from re import _constants as ops
from re import _parser

# More alternatives than this are not spelled out; the pattern then asks for less.
_MOST = 64


def _strings(node: tuple) -> set[str] | None:
    """All strings that a part of a pattern can match, or None if they are too many."""
    op, arg = node
    if op is ops.LITERAL:
        return {chr(arg).lower()}
    if op is ops.IN and all(kind is ops.LITERAL for kind, _ in arg):
        return {chr(code).lower() for _, code in arg}
    if op is ops.SUBPATTERN:
        return _sequence(arg[-1])
    if op is ops.BRANCH:
        found = [_sequence(branch) for branch in arg[1]]
        return None if None in found else set().union(*found)
    if op is ops.MAX_REPEAT and arg[1] == 1:
        found = _sequence(arg[2])
        return found if arg[0] == 1 or found is None else found | {""}
    return None


def _sequence(nodes: list) -> set[str] | None:
    made = {""}
    for node in nodes:
        found = _strings(node)
        if found is None or len(made) * len(found) > _MOST:
            return None
        made = {a + b for a in made for b in found}
    return made


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """A text matches only if, for every item of the list, it holds all trigrams of one of its sets.

    Trigrams are in lower case, whatever the pattern says about case. Runs of the pattern with a
    string shorter than three characters ask for nothing; an empty list means that every text
    must be searched.
    """
    runs, made = [], {""}
    for node in [*_parser.parse(pattern), (None, None)]:
        found = _strings(node) if node[0] else None
        if found is not None and len(made) * len(found) <= _MOST:
            made = {a + b for a in made for b in found}
            continue
        runs.append(made)
        made = found or {""}
    runs.append(made)
    asked = []
    for run in runs:
        sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run}
        if frozenset() not in sets:
            asked.append(sorted((set(s) for s in sets if not any(other < s for other in sets)), key=sorted))
    return asked
