"""Build a Merkle manifest for a corpus: a single root hash and an inclusion proof for each document.

Each language has a tree over its documents, ordered by id. The roots of those trees, the *subroots*, are the leaves
of a top-level tree. Digests are lowercase hex SHA-256, and a parent is the hash of its children's concatenated hex
digests. A final partial group of children, even just one, is hashed like any other. A single leaf is its own root.

Each tree is split into aligned blocks of a few levels. A block is one row that stores each level as a string. Digests
have a fixed width, so a node's children are one substring of the level below, and its siblings are the substrings on
either side of it. Block roots become the nodes of the next tier of blocks. Proofs are propagated top-down with one
row per block, so the documents under a language or a node near the root are never collected into a single group.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    inline,
    length,
    lit,
    nvl,
    octet_length,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from hoistway.llm.ordering import range_partition_with_index, exclusive_prefix_sum
from hoistway.storage.folders import stage, stage_temporarily

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_DIGEST_CHARS = 64
_LEAF_ROW_BYTES = 256
_EMPTY_PROOF = "CAST(array() AS array<struct<before: string, after: string>>)"


@dataclass(frozen=True)
class TreeConfig:
    """The number of children per node and levels per block. Only ``arity`` affects the digests."""

    arity: int = 8
    block_levels: int = 3

    def __post_init__(self):
        if self.arity < 2 or self.block_levels < 1:
            raise ValueError("A node needs two children, and a block one level")

    @property
    def block_nodes(self) -> int:
        return self.arity**self.block_levels


def leaf_hash(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row, encoding each field as ``<UTF-8 byte length>:<text>``, or as ``-`` if null."""
    texts = (col(field).cast("string") for field in fields)
    encoded = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return sha2(concat(*(coalesce(value, lit("-")) for value in encoded)), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and the sibling digests in its proof. No other rows are needed."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def serialize_proof(proof: Column | str) -> Column:
    """Concatenate a proof's digests into one string, level by level and left to right."""
    return concat_ws(
        "", transform(proof, lambda step: concat(step["before"], step["after"]))
    )


def build_manifest(
    documents: DataFrame,
    fields: Sequence[str] = FIELDS,
    shape: TreeConfig = TreeConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` for every row.

    ``proof`` has one step per level from the leaf to the root, holding the sibling digests ``before`` and ``after``.

    Every row becomes a leaf, including duplicates, and long text is hashed in full. Null ids sort first, and ties on
    id are broken by leaf hash. A null ``lang`` is treated as a separate language and sorts first; the rest use byte
    order. Columns outside ``fields`` are ignored. An empty input has no root and returns no rows.
    """
    return _with_proofs(
        documents.select("doc_id", "lang", leaf_hash(fields).alias("leaf")), shape
    )


def verify_copy(
    documents: DataFrame,
    copy: DataFrame,
    fields: Sequence[str] = FIELDS,
    shape: TreeConfig = TreeConfig(),
) -> DataFrame:
    """Build the manifest of ``documents`` and check that ``copy`` contains each document unchanged.

    ``folded_root`` is the root recomputed from the document's proof and the copy's row with the same id. ``verified``
    is true if it matches the manifest root. A document missing from the copy has a null ``folded_root`` and is not
    verified. If the copy has several rows for an id, an exact match is preferred, then the smallest leaf hash. Rows
    that exist only in the copy are not reported.
    """

    def hash_rows(df: DataFrame, *columns: str) -> DataFrame:
        return df.select(
            struct("doc_id").alias("id"), leaf_hash(fields).alias("leaf"), *columns
        )

    with stage_temporarily(hash_rows(copy).distinct()) as copy_leaves:
        min_leaves = copy_leaves.groupBy("id").agg(F.min("leaf").alias("least"))
        matches = copy_leaves.withColumn("equal", col("leaf"))
        joined = (
            hash_rows(documents, "doc_id", "lang")
            .join(matches, ["id", "leaf"], "left")
            .join(min_leaves, "id", "left")
        )
        manifest = _with_proofs(
            joined.select(
                "doc_id", "lang", "leaf", nvl("equal", "least").alias("copied")
            ),
            shape,
        )
    recomputed = manifest.withColumn(
        "folded_root", compute_root_from_proof("copied", "proof")
    ).drop("copied")
    return recomputed.withColumn("verified", col("folded_root").eqNullSafe(col("root")))


def audit_copy(
    copy: DataFrame, manifest: DataFrame, root: str, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Reconcile a copy against a stored ``manifest`` and a trusted ``root``, without the original documents.

    Returns one row per ``doc_id`` in either table, treating null as a single id, with its row counts in the manifest
    (``listed``) and the copy (``found``). ``status`` is the first that applies: ``unproven`` if an entry's proof does
    not reproduce the root, ``added``, ``missing``, ``changed`` if row contents or counts differ, otherwise ``intact``.

    A proof only shows that its own entry is included under the root. To detect a document deleted from both tables or
    duplicated in both, compare the root with that of ``build_manifest(copy)``. Only digests are shuffled. Long text is
    hashed in full, other columns are ignored, and two empty inputs return no rows.
    """
    is_proven = (
        compute_root_from_proof("leaf", "proof").eqNullSafe(root).alias("proven")
    )
    entries = manifest.select("doc_id", "leaf", is_proven, lit(True).alias("is_listed"))
    copy_leaves = copy.select("doc_id", leaf_hash(fields), lit(True), lit(False))
    is_listed = col("is_listed")
    listed = col("listed")
    found = col("found")
    counts = count_if(is_listed).alias("listed"), count_if(~is_listed).alias("found")
    leaves = (
        entries.union(copy_leaves)
        .groupBy("doc_id", "leaf")
        .agg(bool_and("proven").alias("proven"), *counts)
    )
    status = (
        when(~bool_and("proven"), "unproven")
        .when(F.sum(listed) == 0, "added")
        .when(F.sum(found) == 0, "missing")
        .when(bool_or(listed != found), "changed")
        .otherwise("intact")
    )
    totals = (F.sum(name).alias(name) for name in ("listed", "found"))
    return leaves.groupBy("doc_id").agg(status.alias("status"), *totals)


def _with_proofs(leaves: DataFrame, shape: TreeConfig) -> DataFrame:
    """Add roots and a proof to rows with ``doc_id``, ``lang`` and ``leaf``, keeping every column except ``lang``."""
    # Wrap the language in a struct to make the join key null-safe.
    language = struct(col("lang").cast("string").cast("binary").alias("lang"))
    member = struct(*(name for name in leaves.columns if name != "lang"))
    tiers, subroots = _build_tiers(
        _index_leaves(leaves, language, col("doc_id"), col("leaf"), member), shape
    )
    tree = col("tree")
    top_tiers, root = _build_tiers(
        _index_leaves(subroots, lit(0), tree, col("node"), tree), shape
    )

    root_proof = root.selectExpr(
        "tree", "position", "struct(node AS root) AS roots", f"{_EMPTY_PROOF} AS proof"
    )
    subroot_proofs = _descend(top_tiers, root_proof, shape).selectExpr(
        "member AS tree",
        "0L AS position",
        "struct(node AS subroot, roots.root) AS roots",
        "proof",
    )
    return _descend(tiers, subroot_proofs, shape).select("member.*", "roots.*", "proof")


def _index_leaves(
    df: DataFrame, tree: Column, key: Column, node: Column, member: Column
) -> DataFrame:
    """Assign each leaf its ``position`` within its ``tree``, ordered by ``key``, and the leaf count as ``width``."""
    projected = df.select(
        tree.alias("tree"), key.alias("key"), node.alias("node"), member.alias("member")
    )
    with stage_temporarily(projected) as nodes:
        partitioned = range_partition_with_index(
            nodes, ["tree", "key", "node"], nodes.count() * _LEAF_ROW_BYTES
        )
    range_stats = partitioned.groupBy("tree", "range").agg(
        F.count("*").alias("nodes"), F.min("index").alias("first")
    )
    offsets = range_stats.select(
        "tree",
        "range",
        (exclusive_prefix_sum("nodes", "range", "tree") - col("first")).alias("shift"),
        F.sum("nodes").over(Window.partitionBy("tree")).alias("width"),
    )
    with_offsets = partitioned.join(stage(offsets), ["tree", "range"])
    return with_offsets.selectExpr(
        "tree", "width", "index + shift AS position", "node", "member"
    )


def _build_tiers(
    nodes: DataFrame, shape: TreeConfig
) -> tuple[list[DataFrame], DataFrame]:
    """Return the tiers of blocks in bottom-up order, and a DataFrame with each tree's root in ``node``."""
    block_size = shape.block_nodes
    members = sort_array(collect_list(struct("position", "node", "member")))
    blocks = nodes.groupBy(
        "tree", "width", expr(f"position DIV {block_size} AS block")
    ).agg(members.alias("members"))
    # Cast to binary so substring lookups do not have to scan the preceding characters.
    blocks = blocks.withColumn("level_0", concat_ws("", "members.node").cast("binary"))
    for height in range(shape.block_levels):
        level = col(f"level_{height}")
        parents = when(
            col("width") > shape.arity**height, _hash_parent_level(level, shape.arity)
        ).otherwise(level)
        blocks = blocks.withColumn(f"level_{height + 1}", parents)
    block_roots = stage(
        blocks.selectExpr(
            "tree",
            f"(width + {block_size - 1}) DIV {block_size} AS width",
            "block AS position",
            f"CAST(level_{shape.block_levels} AS string) AS node",
            "0 AS member",
        )
    )
    if block_roots.filter("width > 1").isEmpty():
        return [blocks], block_roots
    upper_tiers, roots = _build_tiers(block_roots, shape)
    return [blocks, *upper_tiers], roots


def _hash_parent_level(level: Column, arity: int) -> Column:
    stride = lit(arity * _DIGEST_CHARS)
    starts = sequence(lit(1), length(level), stride)
    return concat_ws(
        "", transform(starts, lambda start: sha2(level.substr(start, stride), 256))
    ).cast("binary")


def _descend(
    tiers: Sequence[DataFrame], proofs: DataFrame, shape: TreeConfig
) -> DataFrame:
    """Propagate ``roots`` and ``proof`` from each tree's root to its leaves, extending the proof at every tier."""
    heights = range(shape.block_levels)
    levels_used = sum(
        (col("width") > shape.arity**height).cast("int") for height in heights
    )

    def with_steps(member: Column, index: Column) -> Column:
        steps = (
            _sibling_digests(
                col(f"level_{height}"), index / shape.arity**height, shape.arity
            )
            for height in heights
        )
        return member.withField("steps", F.slice(array(*steps), 1, levels_used))

    for blocks in reversed(tiers):
        # Force a sort-merge join: Spark cannot estimate how much the proofs have grown and might broadcast them.
        block_proofs = proofs.selectExpr(
            "tree", "position AS block", "roots", "proof"
        ).hint("merge")
        nodes = blocks.join(block_proofs, ["tree", "block"]).select(
            "tree", "roots", "proof", inline(transform("members", with_steps))
        )
        proofs = nodes.withColumn("proof", concat("steps", "proof"))
    return proofs


def _sibling_digests(level: Column, position: Column, arity: int) -> Column:
    """Return the sibling digests ``before`` and ``after`` the node at ``position`` in a level."""

    def slice_digests(start: Column, count: Column) -> Column:
        return level.substr(start * _DIGEST_CHARS + 1, count * _DIGEST_CHARS).cast(
            "string"
        )

    index = position.cast("int")
    n_before = index % arity
    before = slice_digests(index - n_before, n_before)
    after = slice_digests(index + 1, arity - 1 - n_before)
    return struct(before.alias("before"), after.alias("after"))
