"""A Merkle manifest of a corpus, stored as a persistent tree versioned by path copying (Driscoll et al. 1989).

Each source has a tree over its documents, and a top-level tree (the crown) combines the sources' subroots. Digests are
hex-encoded SHA-256. A parent hashes its children's concatenated digests, even if it ends a level and has only one child.

Trees are built in tiers of aligned blocks. A block is a complete subtree of bounded height, stored as one manifest row,
and each tier's block roots are the bottom nodes of the next. Sibling paths are then propagated from each block to its
children. All joins are one-to-one, so neither a very large source nor the root, which is part of every proof and
version, skews rows into a single task. No Python runs on executors.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandline.functions.values import floor_divide
from strandline.operators.joins import with_totals
from strandline.operators.ordering import Ordering
from strandline.runtime import Materializer, materialize_as_table, working_tables

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ROWS_PER_RANKING_BLOCK = 256

# Each proof step holds an ancestor's position and the concatenated sibling digests on each side of its on-path child.
_PATH = "array<struct<in_crown: boolean, level: int, index: long, left: string, right: string>>"
_NODES = "array<struct<in_crown: boolean, level: int, index: long, digest: string>>"
_BLOCK = ["tree", "block"]
_DIGEST_LENGTH = 64


@dataclass(frozen=True)
class TreeShape:
    """A node has `arity` children, and a block spans `block_height` levels. Only the arity affects the digests."""

    arity: int = 3
    block_height: int = 5

    def __post_init__(self):
        if self.arity < 2 or self.block_height < 1:
            raise ValueError(
                "a node needs at least two children, and a block at least one level"
            )

    @property
    def block_size(self) -> int:
        return self.arity**self.block_height


def leaf_digest(
    fields: Sequence[str] = FIELDS, overrides: Mapping[str, Column] | None = None
) -> Column:
    """Hash a row's fields after applying `overrides`. Each is encoded as `<UTF-8 length>:<text>`, or `-` if null."""
    values = [
        (overrides or {}).get(name, F.col(name)).cast("string") for name in fields
    ]
    encoded = [
        F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
        for value in values
    ]
    return F.sha2(F.concat(*encoded), 256)


def _tree_join_key(source: Column) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(source.cast("string").alias("source")).alias("tree")


def _hash_parent(step: Column, child: Column) -> Column:
    return F.sha2(F.concat(step["left"], child, step["right"]), 256)


def _hash_parent_level(children: Column, arity: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(children), arity)
    return F.transform(
        starts,
        lambda start: F.sha2(F.array_join(F.slice(children, start, arity), ""), 256),
    )


def _index_nodes(nodes: DataFrame, store: Materializer) -> DataFrame:
    """Add each node's `index` within its `tree`, ordered by `member` then `digest`, and the tree's `width`."""
    nodes = store(nodes)
    ordering = Ordering.of(
        nodes, ["tree"], ["member", "digest"], ROWS_PER_RANKING_BLOCK
    )
    ranked = ordering.scan(
        nodes, running={"index": F.lit(1)}, total={"width": F.lit(1)}
    )
    return ranked.withColumn("index", F.col("index") - 1)


def _build_tiers(
    nodes: DataFrame, shape: TreeShape, in_crown: bool, store: Materializer
) -> list[DataFrame]:
    """Build the tiers of blocks bottom-up from the trees' leaf nodes."""
    arity = shape.arity
    block_size = shape.block_size
    tiers = []

    def append_parent_level(levels: Column, span: Column) -> Column:
        parents = _hash_parent_level(F.element_at(levels, -1), F.lit(arity))
        return F.when(F.col("width") > span, F.array_append(levels, parents)).otherwise(
            levels
        )

    nodes = _index_nodes(nodes, store)
    spans = F.lit([arity**height for height in range(shape.block_height)])
    while not tiers or not nodes.isEmpty():
        blocks = nodes.groupBy(
            "tree", floor_divide(F.col("index"), block_size).alias("block"), "width"
        ).agg(
            F.sort_array(F.collect_list(F.struct("index", "member", "digest"))).alias(
                "bottom"
            )
        )
        constants = {
            "in_crown": in_crown,
            "arity": arity,
            "size": block_size,
            "level": len(tiers) * shape.block_height,
        }
        tier = blocks.select(
            *_BLOCK,
            "width",
            *[F.lit(value).alias(name) for name, value in constants.items()],
            F.col("bottom.member").alias("members"),
            F.aggregate(spans, F.array("bottom.digest"), append_parent_level).alias(
                "levels"
            ),
        )
        tiers.append(store(tier.withColumn("top", F.element_at("levels", -1)[0])))
        nodes = (
            tiers[-1]
            .filter(F.col("width") > block_size)
            .select(
                "tree",
                F.col("block").alias("index"),
                floor_divide(F.col("width") + block_size - 1, block_size).alias(
                    "width"
                ),
                F.lit(None).cast(nodes.schema["member"].dataType).alias("member"),
                F.col("top").alias("digest"),
            )
        )
    return tiers


def _node_position(height: Column, slot: Column) -> list[Column]:
    """Return the tree position of the ancestor `height` levels above a block's bottom slot."""
    index = floor_divide(F.col("block") * F.col("size") + slot, _subtree_width(height))
    return [
        F.col("in_crown"),
        (F.col("level") + height).alias("level"),
        index.alias("index"),
    ]


def _subtree_width(height: Column) -> Column:
    return F.round(F.pow("arity", height)).cast("int")


def _block_proof_steps(slot: Column) -> Column:
    """Return the proof steps from a block's bottom slot to the block root."""

    def build_step(nodes: Column, height: Column) -> Column:
        pos = floor_divide(slot, _subtree_width(height)).cast("int")
        n_left = pos % F.col("arity")
        left = F.slice(nodes, pos - n_left + 1, n_left)
        right = F.slice(nodes, pos + 2, F.col("arity") - n_left - 1)
        siblings = F.array_join(left, "").alias("left"), F.array_join(right, "").alias(
            "right"
        )
        return F.struct(*_node_position(height + 1, slot), *siblings)

    return F.transform(F.slice("levels", 1, F.size("levels") - 1), build_step)


def _explode_slots(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per bottom node, with its `member`, `index`, `digest` and full `path` to the root."""

    def build_node(member: Column, slot: Column) -> Column:
        digest = F.col("levels")[0][slot]
        path = F.concat(_block_proof_steps(slot), "above")
        index = F.col("block") * F.col("size") + slot
        return F.struct(
            member.alias("member"),
            index.alias("index"),
            digest.alias("digest"),
            path.alias("path"),
        )

    return blocks.select(
        "tree", "subroot", "root", F.inline_outer(F.transform("members", build_node))
    )


def _get_tree_roots(tiers: Sequence[DataFrame]) -> DataFrame:
    """Return each `tree` with its root digest, `top`."""
    return reduce(
        DataFrame.union,
        [tier.filter("width <= size").select("tree", "top") for tier in tiers],
    )


def _propagate_root_paths(
    tiers: Sequence[DataFrame], root_paths: DataFrame
) -> list[DataFrame]:
    """Propagate `subroot`, `root` and the proof path `above` from each tree's root down to all of its blocks."""
    enriched_tiers = []
    for tier in reversed(tiers):
        block_paths = root_paths.join(
            tier.filter("width <= size").select(_BLOCK), "tree"
        )
        if enriched_tiers:
            slots = _explode_slots(enriched_tiers[-1]).withColumnsRenamed(
                {"index": "block", "path": "above"}
            )
            block_paths = block_paths.unionByName(slots.select(block_paths.columns))
        enriched_tiers.append(tier.join(block_paths.hint("merge"), _BLOCK))
    return enriched_tiers[::-1]


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = FIELDS, shape: TreeShape = TreeShape()
) -> DataFrame:
    """Build the manifest table used by the functions below from the `fields` of documents with `doc_id` and `source`.

    Leaves are sorted ascending, nulls first: by ID within a source, and by source bytes in the crown. A single leaf
    is its own subroot, and a single subroot is the root. Every row is a leaf, so duplicate rows change the root; rows
    with the same ID are sorted by digest. Null and empty fields hash differently, and texts are never truncated.
    Other columns are ignored, and empty input returns an empty manifest with no root.
    """
    member = F.col("doc_id").cast("long").alias("member")
    digest = leaf_digest(fields).alias("digest")
    with working_tables(docs.sparkSession) as store:
        source_tiers = _build_tiers(
            docs.select(_tree_join_key(F.col("source")), member, digest),
            shape,
            False,
            store,
        )
        subroots = _get_tree_roots(source_tiers).selectExpr(
            "tree.source AS member", "top AS digest"
        )
        crown_tiers = _build_tiers(
            subroots.select(_tree_join_key(F.lit(None)), "*"), shape, True, store
        )
        root_exprs = [
            "tree",
            f"cast(array() AS {_PATH}) AS above",
            "string(NULL) AS subroot",
            "top AS root",
        ]
        crown_tiers = _propagate_root_paths(
            crown_tiers, _get_tree_roots(crown_tiers).selectExpr(*root_exprs)
        )
        paths = _explode_slots(crown_tiers[0]).withColumnsRenamed(
            {"path": "above", "digest": "own"}
        )
        paths = store(
            paths.select(
                _tree_join_key(F.col("member")),
                "above",
                F.col("own").alias("subroot"),
                "root",
            )
        )
        blocks = [
            *_propagate_root_paths(source_tiers, paths),
            *[tier.withColumn("members", F.lit(None)) for tier in crown_tiers],
        ]
        return materialize_as_table(
            reduce(DataFrame.unionByName, blocks).drop("top", "width")
        )


def _filter_leaf_blocks(manifest: DataFrame) -> DataFrame:
    return manifest.filter("level = 0 AND NOT in_crown")


def _explode_leaves(manifest: DataFrame) -> DataFrame:
    return _filter_leaf_blocks(manifest).select(
        *_BLOCK, F.posexplode(F.col("levels")[0]).alias("slot", "leaf")
    )


def nodes(manifest: DataFrame) -> DataFrame:
    """Return one row per node: `source` (null in the crown), `in_crown`, `level`, `index` and `digest`."""
    levels = manifest.select("*", F.posexplode("levels").alias("height", "nodes")).drop(
        "levels", "members", "above"
    )
    # Skip the bottom level of non-leaf blocks, which duplicates the roots of their child blocks.
    exploded = levels.filter("height > 0 OR level = 0 AND NOT in_crown").select(
        "*", F.posexplode("nodes")
    )
    height = F.col("height")
    return exploded.select(
        "tree.source",
        *_node_position(height, F.col("pos") * _subtree_width(height)),
        F.col("col").alias("digest"),
    )


def build_proofs(manifest: DataFrame) -> DataFrame:
    """Return each document's inclusion `proof`, `doc_id`, `source`, per-source `index`, `leaf`, `subroot` and `root`."""
    columns = [
        "member AS doc_id",
        "tree.source",
        "index",
        "digest AS leaf",
        "subroot",
        "root",
        "path AS proof",
    ]
    return _explode_slots(_filter_leaf_blocks(manifest)).selectExpr(*columns)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest root only for the recorded document."""
    return F.aggregate(proof, leaf, lambda child, step: _hash_parent(step, child))


def concat_sibling_digests(proof: Column | str) -> Column:
    """Concatenate a proof's sibling digests, from leaf to root and left to right."""
    return F.array_join(
        F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""
    )


def verify(
    docs: DataFrame, proofs: DataFrame, root: str, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Verify any subset of a corpus against a trusted `root` using `proofs` from `build_proofs`, without the manifest.

    Returns each distinct document's `doc_id`, `leaf`, `n_rows` and `verified`, which is true if any proof links its
    leaf to the root. Proofs are untrusted: their siblings must be complete digests, or a recorded text containing a
    digest could be passed off as that digest's parent. Null fields and texts of any length are hashed as in the
    manifest. A null or missing proof verifies nothing, other columns are ignored, and empty input returns no rows.
    """
    digests_regex = rf"\A(?:[0-9a-f]{{{_DIGEST_LENGTH}}})*\z"
    is_well_formed = F.forall(
        "proof",
        lambda step: step["left"].rlike(digests_regex)
        & step["right"].rlike(digests_regex),
    )
    verified_leaves = proofs.filter(
        is_well_formed & (compute_root_from_proof("leaf", "proof") == root)
    ).select("leaf", F.lit(True).alias("verified"))
    doc_leaves = docs.groupBy("doc_id", leaf_digest(fields).alias("leaf")).agg(
        F.count("*").alias("n_rows")
    )
    return doc_leaves.join(
        verified_leaves.distinct().hint("merge"), "leaf", "left"
    ).select(*doc_leaves.columns, F.isnotnull("verified").alias("verified"))


def build_edits(
    docs: DataFrame, overrides: Mapping[str, Column], fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return each document's current `leaf` and its `new_leaf` after applying the field `overrides`."""
    return docs.select(
        leaf_digest(fields).alias("leaf"),
        leaf_digest(fields, overrides).alias("new_leaf"),
    )


def _copy_path(copied_nodes: Column, steps: Column) -> Column:
    """Append a rehashed copy of each ancestor in `steps` to a version's copied nodes."""

    def append_ancestor(path: Column, step: Column) -> Column:
        digest = _hash_parent(step, F.element_at(path, -1)["digest"]).alias("digest")
        position = [step[name].alias(name) for name in ("in_crown", "level", "index")]
        return F.concat(path, F.array(F.struct(*position, digest)))

    return F.aggregate(steps, copied_nodes.cast(_NODES), append_ancestor)


def fork_per_edit(manifest: DataFrame, edits: DataFrame) -> DataFrame:
    """Create a separate tree version for each leaf changed by `edits` (`leaf`, `new_leaf`), with only that change.

    Returns `doc_id`, `source`, `index`, `new_leaf`, `new_root` and the `copied` nodes (the leaf and its ancestors).
    A version shares all other nodes with the manifest, which is not modified. Ancestors within the leaf's block are
    copied first, then the same task continues to the root using the sibling path stored on the block.

    No-op edits and edits that match no manifest leaf produce no version. Edits are deduplicated, and each leaf of a
    duplicated document gets its own version.
    """
    blocks = _filter_leaf_blocks(manifest)
    leaves = _explode_leaves(manifest)
    changes = (
        materialize_as_table(edits.select("leaf", "new_leaf"))
        .filter("leaf != new_leaf")
        .distinct()
    )
    edited_leaves = leaves.join(changes.hint("merge"), "leaf")
    slot = F.col("slot")
    new_leaf = F.array(
        F.struct(*_node_position(F.lit(0), slot), F.col("new_leaf").alias("digest"))
    )
    copied_nodes = _copy_path(
        _copy_path(new_leaf, _block_proof_steps(slot)), F.col("above")
    )
    versions = edited_leaves.join(blocks.hint("merge"), _BLOCK).withColumn(
        "copied", copied_nodes
    )
    return versions.select(
        F.col("members")[slot].alias("doc_id"),
        "tree.source",
        (F.col("block") * F.col("size") + slot).alias("index"),
        "new_leaf",
        F.element_at("copied", -1)["digest"].alias("new_root"),
        "copied",
    )


def _update_block_levels(levels: Column, updates: Column) -> Column:
    """Rehash a block's levels after applying the `updates` map to its bottom slots. Unchanged nodes are null."""
    bottom = F.transform(
        levels[0], lambda digest, slot: F.coalesce(updates[slot], digest)
    )
    new_levels = F.aggregate(
        F.slice(levels, 2, F.size(levels)),
        F.array(bottom),
        lambda acc, _: F.array_append(
            acc, _hash_parent_level(F.element_at(acc, -1), F.col("arity"))
        ),
    )
    return F.zip_with(
        new_levels,
        levels,
        lambda new, old: F.zip_with(new, old, lambda a, b: F.when(a != b, a)),
    )


def _get_parent_slots(copied_blocks: DataFrame) -> DataFrame:
    """Map each copied block's new root to its slot in the parent block."""
    step = F.col("above")[0]
    index = step["index"] * F.col("arity") + floor_divide(
        F.length(step["left"]), _DIGEST_LENGTH
    )
    return copied_blocks.filter(F.size("above") > 0).select(
        _tree_join_key(F.when(~step["in_crown"], F.col("tree.source"))),
        floor_divide(index, F.col("size")).alias("block"),
        (index % F.col("size")).cast("int").alias("slot"),
        F.element_at("levels", -1)[0].alias("digest"),
        step["in_crown"].alias("in_crown"),
        (step["level"] - 1).alias("level"),
    )


def apply_edits(manifest: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply all `edits` (`leaf`, `new_leaf`) in a single new tree version, for example after a bulk redaction.

    Returns the copied nodes in the schema of `nodes`, plus the version's `new_root`. All other nodes are shared with
    the manifest. Edits are merged per block, so a common ancestor is copied once and no text is read.

    Edits that are no-ops, contain a null or match no leaf are ignored; if none remain, the result is empty.
    Conflicting edits to a leaf resolve to the lowest `new_leaf`, which replaces every copy of a duplicated document.
    """
    changes = materialize_as_table(edits.select("leaf", "new_leaf")).filter(
        "leaf != new_leaf"
    )
    resolved_edits = changes.groupBy("leaf").agg(F.min("new_leaf").alias("digest"))
    edited_leaves = (
        _explode_leaves(manifest)
        .join(resolved_edits.hint("merge"), "leaf")
        .drop("leaf")
    )
    updates = edited_leaves.withColumns({"in_crown": F.lit(False), "level": F.lit(0)})
    copied_blocks = manifest.limit(0)
    # Safe to collect and loop over: the number of tiers is logarithmic in the corpus size.
    for in_crown, level in sorted(
        manifest.select("in_crown", "level").distinct().collect()
    ):
        in_tier = (F.col("in_crown") == in_crown) & (F.col("level") == level)
        slots = F.map_from_entries(F.collect_list(F.struct("slot", "digest"))).alias(
            "changed"
        )
        affected = manifest.filter(in_tier).join(
            updates.filter(in_tier).groupBy(_BLOCK).agg(slots).hint("merge"), _BLOCK
        )
        rehashed = affected.withColumn(
            "levels", _update_block_levels(F.col("levels"), F.col("changed"))
        ).drop("changed")
        copied_blocks = copied_blocks.unionByName(materialize_as_table(rehashed))
        updates = _get_parent_slots(copied_blocks)
    new_root = copied_blocks.filter(F.size("above") == 0).agg(
        F.max(F.element_at("levels", -1)[0]).alias("new_root")
    )
    return with_totals(nodes(copied_blocks).dropna(subset=["digest"]), new_root)


def audit_manifest(manifest: DataFrame, edits: DataFrame) -> DataFrame:
    """Verify every manifest document against the root after applying `edits`, using its original proof.

    Returns `doc_id`, the recorded `leaf`, `subroot` and `root`, the digest of the proof's siblings as `proof_sha256`,
    the recomputed root as `folded_root`, and the `verified` flag. An edited document has one row per distinct edit,
    whose `folded_root` is the root of that edit's version.
    """
    digest_cols = {
        "proof_sha256": F.sha2(concat_sibling_digests("proof"), 256),
        "own": compute_root_from_proof("leaf", "proof"),
    }
    proofs = build_proofs(manifest).withColumns(digest_cols)
    versions = fork_per_edit(manifest, edits).select(
        _tree_join_key(F.col("source")), "index", "new_root"
    )
    joined = proofs.select("*", _tree_join_key(F.col("source"))).join(
        versions.hint("merge"), ["tree", "index"], "left"
    )
    computed_root = F.coalesce("new_root", "own")
    audit_cols = computed_root.alias("folded_root"), (
        computed_root == F.col("root")
    ).alias("verified")
    return joined.select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", *audit_cols
    )


def diff_manifest(
    manifest: DataFrame, docs: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return each `doc_id` whose rows differ from the manifest, with its `change`: `added`, `removed` or `changed`.

    Duplicate rows are compared by count, and rows with a null ID are reported as one group.
    """
    expected = _filter_leaf_blocks(manifest).select(
        F.inline(F.arrays_zip("members", F.col("levels")[0])), F.lit(-1)
    )
    actual = docs.select(F.col("doc_id").cast("long"), leaf_digest(fields), F.lit(1))
    deltas = (
        actual.union(expected)
        .toDF("doc_id", "leaf", "n")
        .groupBy("doc_id", "leaf")
        .agg(F.sum("n").alias("n"))
    )
    change = (
        F.when(F.min("n") > 0, "added")
        .when(F.max("n") < 0, "removed")
        .otherwise("changed")
    )
    return deltas.filter("n != 0").groupBy("doc_id").agg(change.alias("change"))
