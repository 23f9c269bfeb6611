"""Synthetic conversation generator and reference implementations of conversation repair and the prefix trie."""

import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
WHITESPACE = " \t\n\x0b\x0c\r"
ROLES = ["user", "user", "assistant", "assistant", "system", "tool", "User", "", None]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def generate_random_turns(
    seed: int, lengths: dict, roles: list, texts: list
) -> list[tuple]:
    """Generate ``lengths[conv_id]`` shuffled rows per conversation, with gaps, ties and nulls in the turn numbers."""
    rng = random.Random(seed)
    rows = [
        (
            conv_id,
            rng.choice([i, i, i, i, i + 1, 2 * i, None]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id, length in lengths.items()
        for i in range(length)
    ]
    return rng.sample(rows, len(rows))


def group_ordered_turns(rows, conv_ids=()) -> dict:
    """Map each conversation ID to its sorted (turn, role, text) tuples, including ``conv_ids`` that have no turns."""
    conversations = defaultdict(list, {conv_id: [] for conv_id in conv_ids})
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    for turns in conversations.values():
        turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    return dict(conversations)


def find_violations(turns: list) -> list:
    violations, seen = [], set()
    for _, role, text in turns:
        last_char = text.rstrip(WHITESPACE)[-1:]
        truncation_violation = None if last_char in ".!?" else "truncated"
        violations.append(
            "blank"
            if not last_char
            else "duplicate" if (role, text) in seen else truncation_violation
        )
        seen.add((role, text))
    return violations


def find_min_cost_repair(turns: list) -> tuple[int, str, tuple]:
    """Return the minimum cost, edit script and repaired turns, tracking the best full repair for each final role."""

    def prune(repairs):
        best_by_last_role = {}
        for repair in sorted(repairs):
            role_initials = "".join(role[:1] or "?" for role, _ in repair[2])
            if re.fullmatch("s?(ua)*u?", role_initials):
                best_by_last_role.setdefault(role_initials[-1:], repair)
        return best_by_last_role

    def extend_with_inserts(repairs):
        for _ in range(3):
            insert_candidates = [
                (cost + 2, edit_script + "I", (*repaired_turns, (role, "")))
                for cost, edit_script, repaired_turns in repairs.values()
                for role in ("user", "assistant")
            ]
            repairs = prune([*repairs.values(), *insert_candidates])
        return repairs

    repairs = extend_with_inserts({"": (0, "", ())})
    for (_, role, text), violation in zip(turns, find_violations(turns)):
        truncation_cost = violation == "truncated"
        edits = [(3, "D", ())]
        if violation not in ("blank", "duplicate"):
            edits += [
                (truncation_cost, "K", ((role, text),)),
                *[
                    (2 + truncation_cost, "R", ((new_role, text),))
                    for new_role in ("user", "assistant")
                ],
            ]
        candidates = [
            tuple(acc + delta for acc, delta in zip(repair, edit))
            for repair in repairs.values()
            for edit in edits
        ]
        repairs = extend_with_inserts(prune(candidates))
    return min(
        repair for last_role, repair in repairs.items() if last_role in ("", "a")
    )


def expected_repairs(rows, conv_ids=()) -> list[tuple]:
    report = []
    for conv_id, turns in group_ordered_turns(rows, conv_ids).items():
        turn_numbers = {turn for turn, _, _ in turns} - {None}
        violations = find_violations(turns)
        n_missing_turns = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        n_illegal_transitions = sum(
            prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(turns)
        )
        cost, edit_script, repaired_turns = find_min_cost_repair(turns)
        violation_counts = map(violations.count, ("blank", "duplicate", "truncated"))
        report.append(
            (
                conv_id,
                n_missing_turns,
                *violation_counts,
                n_illegal_transitions,
                cost,
                edit_script,
                digest("\n".join(map(":".join, repaired_turns))),
            )
        )
    return report


def expected_prefixes(rows, conv_ids=()) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    terminal_ids = defaultdict(list)
    for conv_id, turns in sorted(
        group_ordered_turns(rows, conv_ids).items(),
        key=lambda item: (item[0] is None, item[0]),
    ):
        path = tuple(row[1:] for row in turns)
        terminal_ids[path] += [] if conv_id is None else [str(conv_id)]
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
    child_counts = defaultdict(int)
    leaf_counts = defaultdict(int)
    words_saved = defaultdict(int)
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        leaf_counts[node] = leaf_counts[node] or 1
        if node:
            words_saved[node] += (len(ids_by_prefix[node]) - 1) * len(
                re.findall(f"[^{WHITESPACE}]+", node[-1][1])
            )
            child_counts[node[:-1]] += 1
            leaf_counts[node[:-1]] += leaf_counts[node]
            words_saved[node[:-1]] += words_saved[node]
    return [
        (ids[0], len(node), ids_by_prefix[node[:-1]][0] if node else None, len(ids))
        + (
            child_counts[node],
            leaf_counts[node],
            words_saved[node],
            digest(",".join(terminal_ids[node])),
        )
        for node, ids in ids_by_prefix.items()
    ]
