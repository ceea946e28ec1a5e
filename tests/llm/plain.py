"""Brute-force reference implementations and helpers shared by the operator tests."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Mapping, Sequence


def words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def mark_repeated_positions(
    sequences: Mapping[int, Sequence], window: int
) -> dict[int, list[bool]]:
    """Return a mask per sequence of the positions covered by a previously seen window, scanning in ID order."""
    seen, masks = set(), {}
    for doc_id, sequence in sorted(sequences.items()):
        masks[doc_id] = [False] * len(sequence)
        for start in range(len(sequence) - window + 1):
            if sequence[start : start + window] in seen:
                masks[doc_id][start : start + window] = [True] * window
            seen.add(sequence[start : start + window])
    return masks


def uses_python_udf(df) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
