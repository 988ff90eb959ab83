"""Small synthetic conversations and a brute-force reference implementation of their repair."""

import heapq
import re
from collections import defaultdict
from itertools import pairwise
from random import Random

from tests.llm.corpus import sha256
from tests.support import create_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
_VALID_ROLE_PREFIX = re.compile("s?(ua)*u?")


def create_turns_df(spark, rows):
    return create_df(spark, TURNS_SCHEMA, rows).repartition(3)


def random_turns(seed, conv_id, n_turns):
    rng = Random(seed)
    roles = [*["user", "assistant"] * 4, "system", "tool", "admin", "User", "", None]
    texts = [" \t", None, "Again.", "Cut sho", "苔?\r\n", "a\\b <turn> ### User:!"]
    return [
        (
            conv_id,
            rng.choice([i, i, i, i + 3, None]),
            rng.choice(roles),
            rng.choice([rng.choice(texts), f"Turn {i}.", f"Turn {i}"]),
        )
        for i in range(n_turns)
    ]


def edge_case_turns():
    """Return turns covering short and long conversations, very long text, duplicates and nulls."""
    rows = [row for i in range(40) for row in random_turns(i, i, i % 9 + 1)]
    rows += [*random_turns(1, 100, 150), *random_turns(2, None, 40), *rows[:7]]
    rows += [
        (101, 0, "user", "long " * 60_000 + "."),
        *[(102, 5, "user", "Copy.")] * 30,
    ]
    return [*rows, (103, None, None, None)]


def group_and_sort_turns(rows):
    """Return sorted turns per conversation, replacing null roles and texts with empty strings."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    for turns in conversations.values():
        turns.sort(key=lambda turn: (turn[0] is not None, turn[0] or 0, turn[1:]))
    return conversations


def find_violations(turns):
    violations, seen = [], set()
    for _, role, text in turns:
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        if not last_char:
            violations.append("blank")
        elif (role, text) in seen:
            violations.append("duplicate")
        else:
            violations.append(None if last_char in ".!?" else "truncated")
        seen.add((role, text))
    return violations


def find_min_cost_repair(turns):
    """Return the cost, audit and repaired turns via uniform-cost search, breaking ties by audit."""
    violations = find_violations(turns)
    queue = [(0, "", 0, "", ())]
    visited = set()
    while True:
        cost, audit, position, initials, result = heapq.heappop(queue)
        if (
            not _VALID_ROLE_PREFIX.fullmatch(initials)
            or (position, initials[-1:]) in visited
        ):
            continue
        if position == len(turns) and VALID_ROLE_SEQUENCE.fullmatch(initials):
            return cost, audit, result
        visited.add((position, initials[-1:]))
        edits = [(5, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(turns):
            edits.append((2, "D", 1, []))
            if violations[position] in (None, "truncated"):
                _, role, text = turns[position]
                penalty = 5 if violations[position] else 0
                edits.append((penalty, "K", 1, [(role, text)]))
                edits += [
                    (penalty + 1, "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, edit_code, consumed, added in edits:
            next_initials = initials + "".join(role[:1] or "?" for role, _ in added)
            entry = (
                cost + edit_cost,
                audit + edit_code,
                position + consumed,
                next_initials,
                (*result, *added),
            )
            heapq.heappush(queue, entry)


def expected_repair(conv_id, turns):
    """Return the expected repair report row for a conversation."""
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    violation_counts = map(
        find_violations(turns).count, ("blank", "duplicate", "truncated")
    )
    transitions = (prev[1][:1] + curr[1][:1] for prev, curr in pairwise(turns))
    n_invalid = sum(pair not in ("su", "ua", "au") for pair in transitions)
    cost, audit, result = find_min_cost_repair(turns)
    return (
        conv_id,
        gaps,
        *violation_counts,
        n_invalid,
        cost,
        audit,
        sha256("\n".join(map(":".join, result))),
    )


def expected_round_trip(conv_id, turns):
    """Return the expected report fields after formatting and parsing a conversation."""
    transcript = "".join(f"{role}\n{text}\n" for _, role, text in turns)
    loss_text = "".join(text for _, role, text in turns if role == "assistant")
    return conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)
