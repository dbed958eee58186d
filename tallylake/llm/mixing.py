"""Mix data sources to target weights using only DataFrame operations.

The words of each source are concatenated and split into fixed-length blocks. Each slot in an output
shard draws a source at random, so per-shard counts are multinomial. A source's n-th draw overall is
mapped to a block by a pseudorandom permutation that changes with each pass (*epoch*) over the source,
and the blocks are then joined by index.

Sampling does not affect the totals: a source stops at its target, its last block is truncated, and
later draws fill its unused slots. Any quota left after sampling is appended at the end, so every
shard except the last is full.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallylake.llm.staging import Staging, estimate_num_partitions
from tallylake.llm.symbols import let, split_words

# Adds ``target``, the number of words to sample, to a DataFrame with one row per source (source, source_size).
Recipe = Callable[[DataFrame], DataFrame]

# Document offsets are computed per hash bucket (``lane``), so no single task processes an entire source.
_MIN_LANE_BITS = 10
_ROWS_PER_TASK = 100_000
_TICKET_CELLS = 4096
_SHUFFLE_STEPS = 32


def compute_weighted_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` word count to ``sources`` (source, source_size, weight).

    A budget of ``total_share`` times the total word count is allocated by weight. Each source is capped at
    ``max_epochs`` times its size, and the excess is redistributed to the others. A null or non-positive
    weight gives a target of 0. The input has one row per source and is processed in a single partition.
    """
    weight = F.greatest("weight", F.lit(0)).cast("double")
    cap = F.col("source_size") * float(max_epochs)
    global_window = Window.partitionBy()
    cap_window = global_window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "source"
    )
    prior_caps = F.zeroifnull(
        F.sum(cap).over(cap_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    remaining_weight = (
        F.sum(weight).over(global_window) - F.sum(weight).over(cap_window) + weight
    )
    # Words per unit of weight, assuming all preceding sources are capped. The maximum is the actual rate.
    rate = F.when(
        weight > 0,
        F.try_divide(
            total_share * F.sum("source_size").over(global_window) - prior_caps,
            remaining_weight,
        ),
    )
    with_rates = sources.withColumn("target", rate)
    return with_rates.withColumn(
        "target",
        F.least(cap, weight * F.zeroifnull(F.max("target").over(global_window))),
    )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that maps input rows to output blocks.

    ``rows`` holds each input row as the struct ``row``, with row_id, pool (its source) and size. ``pieces``
    maps word spans (first, count) of each row to their output locations (shard, slot, position).
    """

    rows: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return every input row with ``size``, ``source_size``, ``target`` and its sampled word count, ``taken``."""
        sampled_counts = self.pieces.groupBy("row_id").agg(
            F.sum("count").alias("taken")
        )
        joined = self.rows.join(sampled_counts, "row_id", "left").join(
            self.sources, "pool"
        )
        extra_cols = {name: F.col(name) for name in ("size", "source_size", "target")}
        return _unpack_row_struct(
            joined, {**extra_cols, "taken": F.zeroifnull("taken")}
        )

    def documents(self) -> DataFrame:
        """Return each input row once per epoch that samples it. Partially sampled texts keep only the sampled words."""
        spans = F.sort_array(F.collect_list(F.struct("first", "count"))).alias("runs")
        sampled = self.pieces.groupBy("row_id", "epoch").agg(
            spans, F.sum("count").alias("taken")
        )
        sampled_words = let(
            split_words("row.text"),
            lambda words: F.flatten(
                F.transform("runs", lambda span: _slice(words, span))
            ),
        )
        text = F.when(F.col("taken") == F.col("size"), F.col("row.text")).otherwise(
            F.array_join(sampled_words, " ")
        )
        return _unpack_row_struct(self.rows.join(sampled, "row_id"), {"text": text})

    def blocks(self) -> DataFrame:
        """Return training blocks (shard, slot, source, tokens). Only a source's last block per epoch can be short."""
        span_struct = F.struct("shard", "slot", "position", "first", "count")
        row_spans = self.pieces.groupBy("row_id").agg(
            F.collect_list(span_struct).alias("pieces")
        )

        def add_tokens(words: Column) -> Column:
            return F.transform(
                "pieces", lambda span: span.withField("tokens", _slice(words, span))
            )

        tokenized = self.rows.join(row_spans, "row_id").select(
            "pool.source", F.inline(let(split_words("row.text"), add_tokens))
        )
        sorted_spans = F.sort_array(F.collect_list(F.struct("position", "tokens")))
        return tokenized.groupBy("shard", "slot", "source").agg(
            F.flatten(sorted_spans["tokens"]).alias("tokens")
        )


def mix_sources(
    docs: DataFrame,
    recipe: Recipe,
    *,
    size: Column | None = None,
    block_tokens: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``docs`` (doc_id, source, text) where each source contributes its rounded target word count.

    ``size`` is the word count per row and is computed from ``text`` by default. The result is
    deterministic for a given input and ``seed``, regardless of session settings.

    A null source is treated as a separate source. Null or empty texts have size 0 and are never sampled.
    Rows with null or duplicate ids are mixed like any others, and long texts span multiple blocks. Empty
    input returns an empty mix.
    """
    staging = Staging(docs.sparkSession)
    with_sizes = docs.select(
        F.struct("*").alias("row"),
        F.monotonically_increasing_id().alias("row_id"),
        # Wrap the source in a struct to make the join key null-safe.
        F.struct("source").alias("pool"),
        F.zeroifnull(F.size(split_words("text")) if size is None else size)
        .cast("long")
        .alias("size"),
    )
    rows, n_rows = staging.keep_and_count(with_sizes)
    source_sizes = rows.groupBy("pool.source").agg(F.sum("size").alias("source_size"))
    sources = staging.keep(_add_draw_quotas(recipe(source_sizes), block_tokens))

    n_slots = sources.agg(F.sum("draws")).first()[0] or 0
    draw_ranges = _compute_shard_draw_ranges(sources, n_slots, shard_blocks, seed)
    draw_ranges = draw_ranges.repartition(
        estimate_num_partitions(docs.sparkSession, n_slots, _ROWS_PER_TASK), "shard"
    )
    # Materialize the exploded draws; otherwise Spark underestimates their size and broadcasts them.
    assignments = staging.keep(_assign_blocks_to_slots(draw_ranges, block_tokens, seed))
    block_start = F.col("block") * block_tokens
    span_start = F.greatest("start", block_start)
    span_end = F.least(F.col("start") + F.col("size"), block_start + F.col("length"))
    spans = (
        _pack_rows_into_blocks(rows, n_rows, block_tokens, seed)
        .join(assignments, ["pool", "block"])
        .withColumns(
            {
                "position": span_start - block_start,
                "first": span_start - F.col("start"),
                "count": span_end - span_start,
            }
        )
        .filter("count > 0")
        .select("row_id", "epoch", "shard", "slot", "position", "first", "count")
    )
    return MixPlan(rows, sources.select("pool", "source_size", "target"), spans)


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of [0, ``size``) determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table.
    """

    def permute(params: Column) -> Column:
        def swap_or_not(position: Column, step: Column) -> Column:
            step_key = F.xxhash64(params["key"], step)
            partner = F.pmod(
                F.pmod(step_key, params["size"]) - position, params["size"]
            )
            return F.when(
                F.xxhash64(step_key, F.greatest(position, partner)) < 0, partner
            ).otherwise(position)

        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_SHUFFLE_STEPS)), index.cast("long"), swap_or_not
        )

    return let(F.struct(size.alias("size"), key.alias("key")), permute)


def _add_draw_quotas(sources: DataFrame, block_tokens: int) -> DataFrame:
    """Add each source's word ``quota``, the block ``draws`` it needs, and its cumulative offset, ``first_ticket``."""
    size = F.greatest("source_size", F.lit(1))
    quota = (
        F.when(F.col("source_size") > 0, F.greatest(F.round("target"), F.lit(0)))
        .otherwise(0)
        .cast("long")
    )
    draws = _div(quota, size) * F.ceil(size / block_tokens) + F.ceil(
        (quota % size) / block_tokens
    )
    return sources.select(
        F.struct("source").alias("pool"),
        "source_size",
        F.col("target").cast("double"),
        quota.alias("quota"),
        draws.alias("draws"),
        (F.sum(draws).over(Window.orderBy("source")) - draws).alias("first_ticket"),
    )


def _compute_shard_draw_ranges(
    sources: DataFrame, n_slots: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return the range of draw indices [``first_draw``, ``end_draw``) for each shard and source."""
    slots = sources.sparkSession.range(n_slots).select(
        _div(F.col("id"), F.lit(shard_blocks)).alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(max(1, n_slots))).alias("ticket"),
    )
    # Equal-width bins turn the range join on ``ticket`` into an equi-join that large sources cannot skew.
    bin_size = F.lit(n_slots // _TICKET_CELLS + 1)
    first_ticket = F.col("first_ticket")
    last_ticket = F.col("first_ticket") + F.col("draws") - 1
    bins = F.explode(
        F.sequence(_div(first_ticket, bin_size), _div(last_ticket, bin_size))
    )
    draw_counts = (
        slots.withColumn("cell", _div(F.col("ticket"), bin_size))
        .join(sources.filter("draws > 0").withColumn("cell", bins), "cell")
        .filter(F.col("ticket").between(first_ticket, last_ticket))
        .groupBy("pool", "shard")
        .count()
    )
    top_up_draws = sources.select(
        "pool", F.lit(math.ceil(n_slots / shard_blocks)), "draws"
    )
    running_total = F.sum("count").over(Window.partitionBy("pool").orderBy("shard"))
    draw_ranges = (
        draw_counts.union(top_up_draws)
        .join(sources, "pool")
        .withColumns(
            {
                "first_draw": running_total - F.col("count"),
                "end_draw": F.least(running_total, "draws"),
            }
        )
        .filter("first_draw < end_draw")
    )
    return _compact_shards(draw_ranges, shard_blocks)


def _compact_shards(draw_ranges: DataFrame, shard_blocks: int) -> DataFrame:
    """Fill the gaps left by exhausted sources and split the trailing draws at shard boundaries.

    Only the per-shard totals need a global sort.
    """
    with_sizes = draw_ranges.withColumn("size", F.col("end_draw") - F.col("first_draw"))
    shards = with_sizes.groupBy("shard").agg(F.sum("size").alias("size"))
    shards = shards.select(
        "shard", _preceding_size_sum(Window.orderBy("shard")).alias("before")
    )
    offset = F.col("before")
    capacity = F.lit(shard_blocks)
    start = F.col("first_draw") - offset + F.col("shard") * capacity
    return (
        with_sizes.join(shards, "shard")
        .withColumn(
            "before",
            offset + _preceding_size_sum(Window.partitionBy("shard").orderBy("pool")),
        )
        .withColumn(
            "shard",
            F.explode(
                F.sequence(
                    _div(offset, capacity), _div(offset + F.col("size") - 1, capacity)
                )
            ),
        )
        .withColumns(
            {
                "first_draw": F.greatest("first_draw", start),
                "end_draw": F.least("end_draw", start + capacity),
            }
        )
    )


def _assign_blocks_to_slots(
    draw_ranges: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Return the source, epoch, ``block`` index and sampled ``length`` for each shard and slot."""
    size, draw = F.col("source_size"), F.col("draw")
    n_blocks = F.ceil(size / block_tokens)
    n_full = _div(size, F.lit(block_tokens))
    epoch = _div(draw, n_blocks)
    index = draw % n_blocks
    # Keep a source's partial block last, so each draw's word offset is known without a cumulative sum.
    block = F.when(
        index < n_full,
        permute_index(index, n_full, F.xxhash64(F.lit(seed), "pool", epoch)),
    ).otherwise(index)
    length = F.least(
        F.lit(block_tokens), F.col("quota") - epoch * size - index * block_tokens
    )
    slot_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(seed), "pool", draw), "pool", draw
    )
    return (
        draw_ranges.withColumn(
            "draw", F.explode(F.sequence("first_draw", F.col("end_draw") - 1))
        )
        .withColumns(
            {
                "slot": F.row_number().over(slot_window) - 1,
                "epoch": epoch,
                "block": block,
                "length": length,
            }
        )
        .select("shard", "slot", "pool", "epoch", "block", "length")
    )


def _pack_rows_into_blocks(
    rows: DataFrame, n_rows: int, block_tokens: int, seed: int
) -> DataFrame:
    """Add each row's word offset within its source (``start``) and emit one row per ``block`` it overlaps."""
    bucket_bits = max(_MIN_LANE_BITS, (n_rows // _ROWS_PER_TASK).bit_length())
    sort_key = F.xxhash64(F.lit(seed), "row.doc_id", "size")
    bucketed = rows.filter("size > 0").select(
        "row_id",
        "pool",
        "size",
        sort_key.alias("order"),
        F.shiftright(sort_key, 64 - bucket_bits).alias("lane"),
    )
    buckets = bucketed.groupBy("pool", "lane").agg(F.sum("size").alias("size"))
    buckets = buckets.select(
        "pool",
        "lane",
        _preceding_size_sum(Window.partitionBy("pool").orderBy("lane")).alias("start"),
    )
    start = F.col("start") + _preceding_size_sum(
        Window.partitionBy("pool", "lane").orderBy("order", "row_id")
    )
    blocks = F.expr(
        f"sequence(start div {block_tokens}, (start + size - 1) div {block_tokens})"
    )
    return (
        bucketed.join(buckets, ["pool", "lane"])
        .withColumn("start", start)
        .withColumn("block", F.explode(blocks))
    )


def _preceding_size_sum(window: WindowSpec) -> Column:
    return F.sum("size").over(window) - F.col("size")


def _div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _slice(words: Column, span: Column) -> Column:
    return F.slice(words, (span["first"] + 1).cast("int"), span["count"].cast("int"))


def _unpack_row_struct(df: DataFrame, extra_cols: dict[str, Column]) -> DataFrame:
    """Expand the ``row`` struct into top-level columns, adding or replacing those in ``extra_cols``."""
    row = F.col("row")
    for name, value in extra_cols.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")
