"""Naive reference implementation of conversation repair."""

import hashlib
import heapq
import re
from collections.abc import Iterable
from itertools import pairwise


def find_min_cost_repair(
    rows: list[tuple[str, str, str | None]],
) -> tuple[int, str, tuple]:
    """Return the cost, audit string and repaired lines for ``(role, text, fault)`` rows, using uniform-cost search."""
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, position, lines = heapq.heappop(heap)
        role_initials = "".join(role[:1] or "?" for role, _ in lines)
        state = position, cost, audit if len(rows) < 7 else role_initials[-2:]
        if state in visited or not re.fullmatch("s?(ua)*u?", role_initials):
            continue
        visited.add(state)
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, lines
        edits = [(2, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        for role, text, fault in rows[position : position + 1]:
            edits.append((3, "D", 1, []))
            if fault in (None, "truncated"):
                edits.append((bool(fault), "K", 1, [(role, text)]))
                edits += [
                    (2 + bool(fault), "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, edit_code, rows_consumed, added_lines in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + edit_code,
                    position + rows_consumed,
                    (*lines, *added_lines),
                ),
            )


def report(turns: Iterable[tuple]) -> dict:
    """Build the repair report for one conversation from ``(turn, role, text)`` rows."""
    filled = [
        (turn, " " if role is None else role, " " if text is None else text)
        for turn, role, text in turns
    ]
    rows = []
    for _, role, text in sorted(
        filled, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
    ):
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        is_duplicate = any((role, text) == row[:2] for row in rows)
        fault = (
            "blank"
            if not last_char
            else (
                "duplicate"
                if is_duplicate
                else None if last_char in ".!?" else "truncated"
            )
        )
        rows.append((role, text, fault))
    turn_numbers = {turn for turn, _, _ in filled if turn is not None}
    cost, audit, lines = find_min_cost_repair(rows)
    return {
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{
            name: sum(row[2] == name for row in rows)
            for name in ("blank", "duplicate", "truncated")
        },
        "illegal": sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
        ),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256(
            "\n".join(map(":".join, lines)).encode()
        ).hexdigest(),
        "lines": lines,
    }
