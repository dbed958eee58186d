"""Link strings at edit distance 1 without pairwise comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_LENGTH = 512

# Two 64-bit hashes make collisions negligible, so equal hashes can be treated as equal strings.
_SEEDS = {"hash_1": 1, "hash_2": 2}


def find_one_edit_edges(
    df: DataFrame, id_column: str, text_column: str, block_length: int = BLOCK_LENGTH
) -> DataFrame:
    """Return edges (a, b) of IDs that connect distinct strings one insertion, deletion or substitution apart.

    Each string is expanded into variants: itself and every single-code-point deletion. Two strings are one
    edit apart if and only if one is a variant of the other, or they share a variant at the same deletion
    position. Each such group is linked to one representative, so the number of edges is linear.

    Variants are shuffled as hashes, so a long string costs one small row per code point. The alphabet
    size and ``block_length`` bound the number of strings that share a variant, so there are no hot keys.
    """
    variants = _generate_deletion_variants(
        df.select(F.col(id_column).alias("b"), F.col(text_column).alias("text")),
        block_length,
    )
    full_text_id = F.min(F.when(F.col("place") == 0, F.col("b"))).over(
        Window.partitionBy(*_SEEDS)
    )
    same_position_id = F.min("b").over(Window.partitionBy(*_SEEDS, "place"))
    return (
        variants.select(F.coalesce(full_text_id, same_position_id).alias("a"), "b")
        .filter("a != b")
        .distinct()
    )


def _generate_deletion_variants(df: DataFrame, block_length: int) -> DataFrame:
    """Return (b, place, hashes) for each block of each string: intact (place 0) and with each code point deleted.

    The text surrounding a block is hashed once for all its variants, to avoid rehashing the full string for each.
    """
    # Deletion blocks include one extra code point, so that their variants are as long as an intact block.
    context = f"left(text, start), substr(text, start + {block_length} + removed + 1)"
    blocks = (
        df.selectExpr(
            "*", f"explode(sequence(0, length(text), {block_length})) AS start"
        )
        .selectExpr("*", "explode(array(0, 1)) AS removed")
        .selectExpr(
            "b",
            "removed",
            f"substr(text, start + 1, {block_length} + removed) AS block",
            *[
                f"xxhash64({seed}, {context}) AS {name}"
                for name, seed in _SEEDS.items()
            ],
        )
        .filter("length(block) >= removed")
    )
    positions = blocks.selectExpr(
        "*",
        f"explode(sequence(removed, least(length(block), {block_length}) * removed)) AS place",
    )
    variant = "left(block, place - 1) || substr(block, place + 1)"
    return positions.selectExpr(
        "b", "place", *[f"xxhash64({name}, {variant}) AS {name}" for name in _SEEDS]
    )
