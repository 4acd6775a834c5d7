"""Reference implementation of the conversation prefix trie. All turns used in the tests are synthetic."""

from __future__ import annotations

import hashlib
from collections import defaultdict

NODE_COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return sorted `NODE_COLUMNS` rows, one per distinct prefix of the conversations' (role, text) turns."""
    conv_ids_by_node = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    leaf_counts = defaultdict(int)
    saved_tokens = defaultdict(int)
    rows = []
    for node, conv_ids in conv_ids_by_node.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not children[node]
            saved_tokens[node[:depth]] += (
                (len(conv_ids) - 1) * len(node[-1][1].encode()) if node else 0
            )
    for node, conv_ids in conv_ids_by_node.items():
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        node_position = (
            conv_ids[0],
            len(node),
            conv_ids_by_node[node[:-1]][0] if node else None,
        )
        counts = (
            len(conv_ids),
            len(children[node]),
            leaf_counts[node],
            saved_tokens[node],
        )
        rows.append(
            (*node_position, *counts, hashlib.sha256(terminal_ids.encode()).hexdigest())
        )
    return sorted(rows)
