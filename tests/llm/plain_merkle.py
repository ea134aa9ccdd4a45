"""Pure-Python reference implementation of the Merkle manifest, used to verify the distributed one."""

from hashlib import sha256
from itertools import groupby


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def fold(node: str, proof: list[tuple[str, str]]) -> str:
    for left_siblings, right_siblings in proof:
        node = digest(left_siblings, node, right_siblings)
    return node


def tree(nodes: list[str], arity: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each node's inclusion proof: its left and right siblings at every level."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % arity
            proof.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + arity]),
                )
            )
        nodes = [
            digest(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], proofs


def manifest(rows: list[tuple], arity: int = 8) -> list[tuple]:
    """Return (id, leaf, subroot, root, proof) for each (id, source, language, length, text) row."""

    def sort_key(row):
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            leaf(row),
        )

    language_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    subtrees = [tree([leaf(row) for row in group], arity) for group in language_groups]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], arity)
    return [
        (row[0], leaf(row), subroot, root, (*proof, *subroot_proof))
        for group, (subroot, proofs), subroot_proof in zip(
            language_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]
