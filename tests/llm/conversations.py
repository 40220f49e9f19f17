"""Naive reference implementation of the conversation prefix trie."""

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterable

SCHEMA = "conv_id long, turn long, role string, text string"


def group_turns_by_conversation(rows: Iterable[tuple]) -> dict[int, tuple]:
    turns_by_conv_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv_id[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in turns_by_conv_id.items()
    }


def trie_rows(conversations: dict[int, tuple]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    rows = []
    for prefix, conv_ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        terminal_ids = [
            str(conv_id) for conv_id in conv_ids if conversations[conv_id] == prefix
        ]
        leaf_count = sum(not child_counts[node] for node in subtree)
        bytes_saved = sum(
            (len(ids_by_prefix[node]) - 1) * len(node[-1][1].encode())
            for node in subtree
            if node
        )
        position = (
            conv_ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
        )
        digest = hashlib.sha256(",".join(terminal_ids).encode()).hexdigest()
        rows.append(
            (
                *position,
                len(conv_ids),
                child_counts[prefix],
                leaf_count,
                bytes_saved,
                digest,
                len(terminal_ids),
                len(subtree),
            )
        )
    return rows
