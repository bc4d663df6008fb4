"""Mix sources to target weights in fixed-length blocks of words, using only Spark SQL functions.

1. Each source's documents are concatenated in hash order and split into blocks.
2. Each output shard samples how many blocks it takes from each source. The sample is multinomial, conditioned on the
   source totals: shards draw in turn from the pooled quotas without replacement, so every word target is met exactly.
3. A source's slots are numbered across shards and mapped to block indexes by a permutation keyed on source and epoch.
4. Slots are joined to blocks on source and block index.

These steps process only ids and sizes. Texts are joined back at the end, only for the outputs that need them. The
targets are computed in a single task, from one row per source.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, get, lit, row_number, when

from afterfill.llm.corpus import (
    documents_with_row_key,
    sql_let,
    with_running_total,
    replace_text,
)
from afterfill.operators.relational.frames import with_columns, project, aggregate_by
from afterfill.operators.relational.lookups import broadcast_if_small
from afterfill.workspace import materialize

# Each source is split into this many independent buckets, so a skewed source is spread across as many tasks.
NUM_BUCKETS = 1024
SHUFFLE_ROUNDS = 32

# Non-null join key that sorts by code point, with the null source last.
_SOURCE_KEY = "coalesce(concat('+', source), '-')"
_WORDS_WITH_WHITESPACE = r"regexp_extract_all(text, r'\S+\s*', 0)"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a corpus mix.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence assigned round-robin
    to the sources in name order, null last. The mix targets ``volume`` times the corpus word count and uses each
    source for at most ``max_epochs`` epochs; any shortfall is redistributed among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 1
    block_words: int = 2048
    shard_blocks: int = 1024
    seed: int = 0


class CorpusMix:
    """A weighted mix of ``docs`` (doc_id, text, lang, source), as specified by ``config``.

    A word is a run of characters other than ASCII whitespace. A null source is treated as a regular source. Null and
    blank texts have size 0 and are never sampled; long texts span multiple blocks. Every row counts as a separate
    document, including duplicate rows and rows with a null id.
    """

    def __init__(self, docs: DataFrame, config: MixConfig):
        self._docs = documents_with_row_key(docs)
        self._recipe = config
        word_count_sql = r"bigint(regexp_count(coalesce(text, ''), r'\S+'))"
        sizes = materialize(
            project(
                self._docs,
                "doc_id",
                "row_key",
                "source",
                source_key=_SOURCE_KEY,
                size=word_count_sql,
            )
        )
        sources = materialize(_compute_source_targets(sizes, config))
        # A broadcast hint would propagate to the rows exploded from the sources, so apply it only in the joins.
        self._sources = broadcast_if_small(sources)
        bucket_sql = f"pmod(xxhash64({config.seed}, row_key), {NUM_BUCKETS})"
        self._placed = materialize(
            with_running_total(
                sizes,
                ["source_key"],
                bucket_sql,
                "xxhash64(row_key), row_key",
                "size",
                "start",
            )
        )
        self._slots = _slots(
            materialize(_compute_shard_counts(sources, config)), self._sources, config
        )

    def segments(self) -> DataFrame:
        """Return one row per document segment in the mix.

        A segment covers ``n_words`` words starting at ``first_word`` of the document. It is placed at ``block_offset``
        in the block at index ``position`` of ``shard``.
        """
        block_size = self._recipe.block_words
        blocks = with_columns(
            self._placed.filter("size > 0"),
            block=f"explode(sequence(start DIV {block_size}, (start + size - 1) DIV {block_size}))",
        )
        start_sql = f"greatest(start, block * {block_size})"
        # Force a sort-merge join: slots grow with the corpus but are exploded from few rows, so Spark would
        # underestimate their size and broadcast them.
        return with_columns(
            blocks.join(self._slots.hint("merge"), ["source_key", "block"]),
            first_word=f"{start_sql} - start",
            block_offset=f"{start_sql} - block * {block_size}",
            n_words=f"least(start + size, block * {block_size} + slot_words) - {start_sql}",
        ).filter("n_words > 0")

    def usage(self) -> DataFrame:
        """Return each document's ``size``, its source's size and ``target``, and the words ``taken`` in all epochs."""
        join_keys = ["source_key", "start", "size"]
        sampled_words = aggregate_by(self.segments(), join_keys, taken="sum(n_words)")
        joined = self._placed.join(sampled_words, join_keys, "left").join(
            self._sources, "source_key"
        )
        return joined.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the mix as a corpus: one row per sampled document and epoch, containing only the sampled words."""
        epoch_segments = aggregate_by(
            self.segments(),
            ["row_key", "start", "epoch"],
            whole="sum(n_words) = max(size)",
            cuts="sort_array(collect_list(struct(first_word, n_words)))",
        )
        partial_text_sql = sql_let(
            f"array_join(transform(cuts, cut -> {_slice_text('cut')}), '')",
            words=_WORDS_WITH_WHITESPACE,
        )
        return replace_text(
            self._distinct_rows().join(epoch_segments, "row_key"),
            f"IF(whole, text, {partial_text_sql})",
        )

    def blocks(self) -> DataFrame:
        """Return the mix as training input: the shard, position, source, n_words and text of every block."""
        doc_segments = aggregate_by(
            self.segments(),
            ["row_key"],
            cuts="collect_list(struct(shard, position, block_offset, first_word, n_words))",
        )
        texts_sql = sql_let(
            f"transform(cuts, c -> struct(c AS cut, {_slice_text('c')} AS text))",
            words=_WORDS_WITH_WHITESPACE,
        )
        segment_texts = (
            self._distinct_rows()
            .join(doc_segments, "row_key")
            .selectExpr("source", f"inline({texts_sql})")
        )
        return aggregate_by(
            segment_texts.selectExpr("source", "cut.*", "rtrim(text) AS text"),
            ["shard", "position", "source"],
            n_words="sum(n_words)",
            text="array_join(sort_array(collect_list(struct(block_offset, text))).text, ' ')",
        )

    def _distinct_rows(self) -> DataFrame:
        return with_columns(
            self._docs, copy="row_number() OVER (PARTITION BY row_key ORDER BY row_key)"
        ).filter("copy = 1")


def _slice_text(segment: str) -> str:
    return f"array_join(transform(sequence(0, int({segment}.n_words) - 1), i -> words[int({segment}.first_word) + i]), '')"


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return coalesce(*cases, lit(0.0))
    weight_index = (row_number().over(Window.orderBy("source_key")) - 1) % len(weights)
    return get(lit([float(weight) for weight in weights]), weight_index)


def _compute_source_targets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per source with its target word count, computed by closed-form water-filling.

    Sources are ordered by how soon they are exhausted. Each row computes a level (words per unit of weight), assuming
    that exactly the preceding sources are exhausted. The maximum of these levels is the solution.
    """
    sources = aggregate_by(sizes, ["source_key", "source"], source_size="sum(size)")
    sources = with_columns(
        sources.withColumn("weight", _source_weight(config.weights)),
        cap=f"IF(weight > 0, source_size * {config.max_epochs}, 0)",
    )
    window_prefix = "ORDER BY try_divide(cap, weight), source_key ROWS BETWEEN"
    exhausted_words = (
        f"sum(cap) OVER ({window_prefix} UNBOUNDED PRECEDING AND CURRENT ROW) - cap"
    )
    remaining_weight = (
        f"sum(weight) OVER ({window_prefix} CURRENT ROW AND UNBOUNDED FOLLOWING)"
    )
    total_target = f"double({config.volume}) * sum(source_size) OVER ()"
    levels = with_columns(
        sources,
        level=f"try_divide({total_target} - ({exhausted_words}), {remaining_weight})",
    )
    targets = project(
        levels,
        "source_key",
        "source_size",
        target="least(double(cap), weight * max(level) OVER ())",
    )
    block_size = config.block_words
    return with_columns(
        targets,
        quota="bigint(round(target))",
        n_blocks=f"(source_size + {block_size - 1}) DIV {block_size}",
    )


def _compute_shard_counts(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Return the block count per shard and source. Every shard except the last has ``shard_blocks`` blocks in total."""
    block_size = config.block_words
    quotas = project(
        sources.filter("quota > 0"),
        "source_key",
        n_slots=f"(quota DIV source_size) * n_blocks + (quota % source_size + {block_size - 1}) DIV {block_size}",
    )
    slot_ranges = _repartition_for_explode(
        with_columns(
            quotas, first=f"explode(sequence(0L, n_slots - 1, {NUM_BUCKETS}))"
        ),
        "source_key",
        "first",
    )
    slots = with_columns(
        slot_ranges,
        ticket=f"explode(sequence(first, least(first + {NUM_BUCKETS}, n_slots) - 1))",
    )
    hashed = project(
        slots, "source_key", luck=f"xxhash64({config.seed}, source_key, ticket)"
    )
    ranked = with_running_total(
        hashed, [], f"pmod(luck, {NUM_BUCKETS})", "luck, source_key", "1", "turn"
    )
    return aggregate_by(
        with_columns(ranked, shard=f"turn DIV {config.shard_blocks}"),
        ["shard", "source_key"],
        drawn="count(*)",
    )


def _slots(shard_counts: DataFrame, sources: DataFrame, config: MixConfig) -> DataFrame:
    """Map each slot to a block. A source's partial block is last in each epoch; its final slot is capped by its quota."""
    block_size = config.block_words
    shard_counts = with_running_total(
        shard_counts,
        ["source_key"],
        f"shard DIV {NUM_BUCKETS}",
        "shard",
        "drawn",
        "first_slot",
    )
    shard_counts = _repartition_for_explode(
        shard_counts.join(sources, "source_key"), "shard"
    )
    slots = with_columns(
        shard_counts, slot="explode(sequence(first_slot, first_slot + drawn - 1))"
    )
    slots = with_columns(
        slots,
        epoch="slot DIV n_blocks",
        turn="slot % n_blocks",
        n_full=f"source_size DIV {block_size}",
    )
    hash_order = f"ORDER BY xxhash64({config.seed}, slot, source_key), source_key, slot"
    return project(
        with_columns(slots, secret=f"xxhash64({config.seed}, source_key, epoch)"),
        "source_key",
        "shard",
        "epoch",
        position=f"row_number() OVER (PARTITION BY shard {hash_order}) - 1",
        block=f"IF(turn < n_full, {permute_index('turn', 'n_full', 'secret')}, turn)",
        slot_words=f"least({block_size}, least(source_size, quota - epoch * source_size) - turn * {block_size})",
    )


def _repartition_for_explode(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ahead of an explode. An explicit partition count stops AQE from coalescing the partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def permute_index(index: str, size: str, key: str) -> str:
    """Return SQL for a keyed permutation of 0 to ``size`` - 1 (swap-or-not shuffle; Hoang, Morris and Rogaway, 2012)."""
    partner = f"pmod(pmod(xxhash64({key}, step), {size}) - place, {size})"
    should_swap = f"xxhash64({key}, step, greatest(place, {partner})) < 0"
    return f"aggregate(sequence(1, {SHUFFLE_ROUNDS}), bigint({index}), (place, step) -> IF({should_swap}, {partner}, place))"
