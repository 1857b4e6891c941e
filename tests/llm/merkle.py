"""Pure-Python, list-based reference implementation of the Merkle manifest."""

import hashlib
from itertools import groupby


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = (row[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_tree(nodes, fan_out):
    """Return the Merkle root and each leaf's inclusion proof, as left and right siblings per level."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for rank, proof in enumerate(proofs):
            group_index, offset = divmod(rank // leaves_per_node, fan_out)
            proof.append(
                (groups[group_index][:offset], groups[group_index][offset + 1 :])
            )
        nodes, leaves_per_node = [
            sha256(*group) for group in groups
        ], leaves_per_node * fan_out
    return nodes[0], proofs


def compute_root_from_proof(node, proof):
    for left_siblings, right_siblings in proof:
        node = sha256(*left_siblings, node, *right_siblings)
    return node


def manifest(rows, fan_out=16):
    """Return a (source, rank, doc_id, leaf, subroot, root, proof) tuple for each row."""
    leaves = [(row["source"], row["doc_id"], leaf(row)) for row in rows]
    leaves.sort(key=lambda values: [(value is not None, value) for value in values])
    source_groups = [
        list(group) for _, group in groupby(leaves, key=lambda values: values[0])
    ]
    subtrees = [
        build_tree([digest for *_, digest in group], fan_out) for group in source_groups
    ]
    root, subroot_proofs = build_tree([subroot for subroot, _ in subtrees], fan_out)
    return [
        (source, rank, doc_id, digest, subroot, root, proofs[rank] + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for rank, (source, doc_id, digest) in enumerate(group)
    ]
