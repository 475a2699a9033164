"""Mix sources to target weights by pivotal sampling (dependent rounding), using only DataFrame operations.

At a sampling rate of 1.4, each document in a source gets one copy, plus a second with probability
0.4. Independent draws would miss the target due to sampling variance. Instead, pairs of undecided
documents randomly transfer expected word counts, preserving each expectation and their sum, until
one is selected or rejected (Deville and Tillé, 1998). The other moves up a reduction tree whose
nodes hold about ``fan_in`` documents regardless of source size. Only the final document is rounded,
and long documents are decided first so that it is a short one. Duplicate rows pool their expected
copies, so only one copy per distinct document is random, however many duplicates it has.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    asc_nulls_last,
    avg,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from touchline.functions.values import coalesce_zero
from touchline.llm.rows import pack_rows, row_key
from touchline.operators.groups import join_null_safe, union_by_name
from touchline.operators.ordering import apply_to_ordered_groups, number_rows
from touchline.runtime import materialize, release, short_lived_tables

Weights = Mapping[str | None, float] | Sequence[float]

_WORD = r"[^\x20\x09-\x0D]+"
_FRACTION_BITS = 53


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    fan_in: int = 64,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each row's id, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` word count.

    Sizes are word counts; null and blank texts have size 0 and get no copies. A budget of ``share`` of
    all words is allocated to sources by ``weights``: either a mapping, where missing sources have weight 0,
    or a sequence assigned cyclically to sources in code point order. Null is its own source and sorts last.
    Targets are capped at ``max_repeats`` times the source size, and the excess is redistributed by weight.

    Each source's sampled word count is within half a document (usually a short one) of its target.
    Results depend on ``seed`` but not on row order or partitioning. Duplicate rows all count, and their
    copy counts differ by at most one. Long texts are counted and sampled without truncation. Other
    columns are ignored. Empty input returns an empty result.
    """
    key = _key(id_column, text_column, source_column)
    plan = _plan_copies(
        _distinct_documents(documents, key, text_column, source_column),
        weights,
        share,
        max_repeats,
        seed,
        fan_in,
    )
    rows = _replicate_rows(plan, "rows").withColumn("copies", _copies_per_row())
    return rows.select(
        col("key.id").alias(id_column),
        *("source", "size", "source_size", "target", "copies"),
        (col("copies") * col("size")).alias("taken"),
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    fan_in: int = 64,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each input row, unchanged, once for every copy that ``plan_mix`` assigns to it."""
    key = _key(id_column, text_column, source_column)
    with short_lived_tables(documents.sparkSession) as keep:
        plan = _plan_copies(
            _distinct_documents(documents, key, text_column, source_column),
            weights,
            share,
            max_repeats,
            seed,
            fan_in,
        )
        selected = keep(plan.filter(col("copies") > 0).select("key", "rows", "copies"))
    rows = _number_duplicates(pack_rows(documents, key), selected).withColumn(
        "copies", _copies_per_row()
    )
    return _replicate_rows(rows.filter(col("copies") > 0), "copies").select("row.*")


def compute_source_targets(
    sources: DataFrame, weights: Weights, share: float, max_repeats: int
) -> DataFrame:
    """Add ``target`` to (``source``, ``source_size``) rows, allocating the word budget by weighted water-filling."""
    weighted = materialize(_with_weights(sources, weights))
    weight = col("weight")
    cap = col("source_size") * max_repeats
    budget = share * (weighted.agg(F.sum("source_size")).first()[0] or 0)
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= weight * words_per_weight
        num_capped, capped_words, uncapped_weight = weighted.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return weighted.select(
                *sources.columns, least(weight * words_per_weight, cap).alias("target")
            )
        words_per_weight = max(
            words_per_weight, (budget - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped


def pivotal_sample(
    items: DataFrame, most_items: int, seed: int, fan_in: int
) -> DataFrame:
    """Sample from (``source``, ``key``, ``size``, ``mass``) rows and return the ``key`` of each selected item.

    The inclusion probability is ``mass / size``. ``most_items``, the largest source's item count, sets the tree depth.
    """
    selected_keys, residual = _tree_reduce(items, most_items, seed, fan_in)
    return selected_keys.union(
        residual.filter(2 * col("mass") >= col("size")).select("key")
    )


def _pivotal_sample_short_last(
    undecided: DataFrame, most_items: int, seed: int, fan_in: int
) -> DataFrame:
    """Run ``pivotal_sample`` on documents with inclusion probability ``chance``, deciding ``short`` ones last.

    All short documents in a source must have the same probability. The last undecided long document is
    paired with them as a single pooled item, and their probability is adjusted to offset its change in mass.
    """

    def to_items(documents: DataFrame, probability: Column) -> DataFrame:
        return documents.select(
            "source", "key", "size", (col("size") * probability).alias("mass")
        )

    short_docs = undecided.filter("short")
    selected_keys, residual = _tree_reduce(
        to_items(undecided.filter(~col("short")), col("chance")),
        most_items,
        ~seed,
        fan_in,
    )
    pool = struct(
        F.sum("size").alias("size"), (F.sum("size") * col("chance")).alias("mass")
    )
    paired = join_null_safe(
        residual,
        short_docs.groupBy("source", "chance").agg(pool.alias("pool")),
        ["source"],
        "left",
    )
    gains_mass, max_mass, min_mass = _sample_pair_outcome(
        struct("size", "mass"), col("pool"), _seeded_uniform(col("key"), seed)
    )
    new_mass = (
        when(col("pool").isNull(), col("mass"))
        .when(gains_mass, max_mass)
        .otherwise(min_mass)
    )
    paired = materialize(
        paired.withColumns(
            {"mass": new_mass, "shift": (col("mass") - new_mass) / col("pool.size")}
        )
    )
    with_shift = join_null_safe(
        short_docs, paired.select("source", "shift"), ["source"], "left"
    )
    remaining = to_items(with_shift, col("chance") + coalesce_zero("shift")).union(
        paired.select(*residual.columns)
    )
    return selected_keys.union(pivotal_sample(remaining, most_items, seed, fan_in))


def _tree_reduce(
    items: DataFrame, most_items: int, seed: int, fan_in: int
) -> tuple[DataFrame, DataFrame]:
    """Tree-reduce the items with pivotal steps, returning the selected keys and each source's residual item."""
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    level_widths = [1]
    while level_widths[-1] * fan_in < most_items:
        level_widths.append(level_widths[-1] * fan_in)
    selected_per_level = []
    for width in reversed(level_widths):
        key_hash = xxhash64("key", lit(seed))
        draw = _seeded_uniform(key_hash, width)
        candidate = struct(
            key_hash.alias("lot"),
            draw.alias("draw"),
            struct("key", "size", "mass").alias("item"),
        )
        node = pmod(key_hash, lit(width))
        nodes = items.groupBy("source", node).agg(
            sort_array(collect_list(candidate)).alias("all")
        )
        initial_state = _pivotal_state(
            col("all")[0]["item"], F.slice("all.item.key", 1, 0)
        )
        final_state = aggregate(
            F.slice("all", 2, F.size("all")), initial_state, _pivotal_step
        )
        reduced = materialize(nodes.select("source", final_state.alias("outcome")))
        selected_per_level.append(
            reduced.select(explode("outcome.winners").alias("key"))
        )
        items = reduced.select("source", "outcome.undecided.*")
    return union_by_name(selected_per_level), items


def _seeded_uniform(value: Column, salt: int) -> Column:
    """Hash ``value`` and ``salt`` to a deterministic uniform number in [0, 1)."""
    return (
        shiftrightunsigned(xxhash64(lit(salt), value), 64 - _FRACTION_BITS)
        / 2.0**_FRACTION_BITS
    )


def _sample_pair_outcome(
    current: Column, incoming: Column, draw: Column
) -> tuple[Column, Column, Column]:
    """Return whether ``current`` gains mass, and its maximum and minimum final mass. Its expected mass is preserved."""
    total_mass = current["mass"] + incoming["mass"]
    max_mass = least(total_mass, current["size"])
    min_mass = greatest(total_mass - incoming["size"], lit(0.0))
    return draw * (max_mass - min_mass) < current["mass"] - min_mass, max_mass, min_mass


def _pivotal_state(undecided: Column, selected_keys: Column) -> Column:
    return struct(undecided.alias("undecided"), selected_keys.alias("winners"))


def _pivotal_step(standing: Column, entrant: Column) -> Column:
    """Transfer as much mass as possible to one of two items, either selecting it or rejecting the other."""
    current = standing["undecided"]
    incoming = entrant["item"]
    selected_keys = standing["winners"]
    total_mass = current["mass"] + incoming["mass"]

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        selected_state = _pivotal_state(
            donor.withField("mass", total_mass - recipient["size"]),
            array_append(selected_keys, recipient["key"]),
        )
        return when(total_mass >= recipient["size"], selected_state).otherwise(
            _pivotal_state(recipient.withField("mass", total_mass), selected_keys)
        )

    current_gains, _, _ = _sample_pair_outcome(current, incoming, entrant["draw"])
    return when(current_gains, transfer_mass(current, incoming)).otherwise(
        transfer_mass(incoming, current)
    )


def _key(id_column: str, text_column: str, source_column: str) -> Column:
    return row_key(id_column, isnull(source_column), source_column, text_column)


def _distinct_documents(
    documents: DataFrame, key: Column, text_column: str, source_column: str
) -> DataFrame:
    """Return the ``key``, ``source``, ``size`` and row count (``rows``) of each distinct document."""
    word_count = regexp_count(coalesce(text_column, lit("")), lit(_WORD)).cast("long")
    doc_sizes = documents.select(
        key.alias("key"), col(source_column).alias("source"), word_count.alias("size")
    )
    return materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("rows"))
    )


def _plan_copies(
    distinct_docs: DataFrame,
    weights: Weights,
    share: float,
    max_repeats: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (the total across duplicate rows) to each distinct document."""
    size, row_count = col("size"), col("rows")
    sources = distinct_docs.groupBy("source").agg(
        F.sum(size * row_count).alias("source_size"),
        count_if(size > 0).alias("units"),
        avg(when(size > 0, size)).alias("mean_size"),
    )
    sources = materialize(sources)
    max_docs_per_source = sources.agg(F.max("units")).first()[0] or 0
    with_targets = join_null_safe(
        distinct_docs,
        compute_source_targets(sources, weights, share, max_repeats),
        ["source"],
    )
    expected_copies = when(
        size > 0, col("target") / col("source_size") * row_count
    ).otherwise(0.0)
    probability = expected_copies - floor(expected_copies)
    sampling_columns = {
        "chance": probability,
        "short": (row_count == 1) & (size <= col("mean_size")),
    }
    undecided = materialize(
        with_targets.filter(probability > 0)
        .withColumns(sampling_columns)
        .select("source", "key", "size", *sampling_columns)
    )
    extra_copies = _pivotal_sample_short_last(
        undecided, max_docs_per_source, seed, fan_in
    ).withColumn("extra", lit(1))
    release(sources, undecided)
    return with_targets.join(extra_copies, "key", "left").withColumn(
        "copies", floor(expected_copies) + coalesce_zero("extra")
    )


def _copies_per_row() -> Column:
    """Split a document's ``copies`` evenly across its ``rows`` and return the count for row number ``repeat``."""
    return call_function(
        "div", col("copies") + col("rows") - col("repeat"), col("rows")
    )


def _number_duplicates(documents: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the selected rows, numbering duplicates in ``repeat`` when copies do not divide evenly among them."""
    rows = documents.join(selected, "key").withColumn("repeat", lit(1))
    is_uneven = col("copies") % col("rows") != 0
    if selected.filter(is_uneven).isEmpty():
        return rows
    # The serial number only breaks ties between identical rows, so that large groups can be range-partitioned.
    uneven = materialize(
        rows.filter(is_uneven).withColumn("serial", monotonically_increasing_id())
    )
    sort_keys = [xxhash64(to_json("row")), "serial"]
    numbered = apply_to_ordered_groups(
        uneven, ["key"], lambda df, groups: groups.number(df, sort_keys, "repeat")
    )
    return rows.filter(~is_uneven).unionByName(numbered.drop("serial"))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight = when(col("source").isNull(), float(weights.get(None, 0)))
        for name in weights.keys() - {None}:
            weight = weight.when(col("source") == name, float(weights[name]))
        return sources.withColumn("weight", weight.otherwise(0.0))
    numbered = number_rows(sources.orderBy(asc_nulls_last("source")), "number")
    weight_idx = ((col("number") - 1) % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", get(lit([float(weight) for weight in weights]), weight_idx)
    )


def _replicate_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Replicate each row by its ``count_column`` value, which must be positive, numbering copies from 1 in ``repeat``.

    Explodes in chunks so that array sizes stay bounded for very large counts.
    """
    chunk_size = 1 << 16
    chunks = df.withColumn(
        "done", explode(sequence(lit(0), col(count_column) - 1, lit(chunk_size)))
    )
    chunk_end = least(col("done") + chunk_size, count_column)
    return chunks.withColumn("repeat", explode(sequence(col("done") + 1, chunk_end)))
