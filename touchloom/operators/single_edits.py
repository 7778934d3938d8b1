"""Build edges between texts that are one edit apart, with an edge count linear in the total text length.

Two texts are one edit apart if and only if they become equal when one position is masked: either in both, or in
the longer one with a wildcard inserted in the shorter. All texts that share a masked form are mutual neighbours,
so linking each to a single representative yields the same connected components as linking all pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchloom.operators.joins import skew_join

# Texts are split into blocks of each of these sizes in turn. They are first compared with an entire block of the
# smallest size masked, which prunes most positions cheaply.
BLOCK_SIZES = (32_768, 2_048, 128, 8)


def find_single_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return ``id`` pairs that connect all distinct, non-empty ``text`` values that are one edit apart."""
    blocks = _hash_block_contexts(texts)
    shared_contexts = (
        blocks.groupBy("surroundings")
        .agg(F.expr("count(*) > 1 AND min(missing) = 0").alias("is_shared"))
        .filter("is_shared")
    )
    # Texts with the same masked form differ by one code point, so the alphabet size bounds each window partition.
    masked_form_window = Window.partitionBy("surroundings", "blank", "remainder")
    return (
        skew_join(blocks, shared_contexts, ["surroundings"], "left_semi")
        .selectExpr("*", "explode(sequence(1, length(piece) + missing)) AS blank")
        .selectExpr(
            "*", "overlay(piece PLACING '' FROM blank FOR 1 - missing) AS remainder"
        )
        .select("id", F.min("id").over(masked_form_window).alias("neighbour"))
        .filter("id != neighbour")
    )


def _hash_block_contexts(texts: DataFrame) -> DataFrame:
    """Return each text's smallest blocks as ``piece``, each with a 128-bit hash of the surrounding text.

    Each text is emitted in two variants: as is, and as a longer text that is ``missing`` a code point in the block.
    Each hash is chained from the parent block's hash, so only the parent's portion of a long text is hashed.
    """
    blocks = texts.selectExpr(
        "id", "text AS piece", "0 AS surroundings", "explode(array(0, 1)) AS missing"
    )
    for block_size in BLOCK_SIZES:
        context_args = f"surroundings, left(piece, start), substr(piece, start + 1 + {block_size} - missing)"
        blocks = blocks.selectExpr(
            "*",
            f"explode(sequence(0, length(piece) + missing - 1, {block_size})) AS start",
        )
        blocks = blocks.selectExpr(
            "id",
            "missing",
            f"struct(xxhash64(1, {context_args}), xxhash64(2, {context_args})) AS surroundings",
            f"substr(piece, start + 1, {block_size} - missing) AS piece",
        )
    return blocks
