"""Mixing sources to target weights along a curriculum that changes with time.

Every source has a target number of words and a schedule: its weight at
the start and at the end of training. The schedule's integral, scaled to
the target, is the source's cumulative demand. A document covers a stretch
of its source's words, and the inverse of the demand at the stretch's
start is the moment when training reaches it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.ordering import with_running_total
from strata.llm.storage import stored
from strata.session import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code-point order, repeating; the null source comes last.
WEIGHTS = (5.0, 2.0, 1.0)
#: Weight at the end of training, relative to a start of 1, in the same order: the heavy sources fade, the light ones grow.
FINAL = (0.5, 1.0, 2.0)
MOST_PASSES = 3
PARTS = 1024


def repeating(values: tuple[float, ...], rank: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (F.pmod(rank, F.lit(len(values))) + 1).cast("int"))


def source_targets(rows: DataFrame, weights=WEIGHTS, final=FINAL, most_passes: int = MOST_PASSES) -> DataFrame:
    """Per source: its size, target and schedule.

    ``rows`` has ``source`` and ``size``. The targets share the size of all
    sources by weight. A target stops at ``most_passes`` times its source's
    size, and what it can't take goes to the others by weight: the level at
    which ``min(limit, level * weight)`` sums to the whole. The windows run
    over one row per source.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sizes.withColumn("source_id", rank).select(
        "*",
        repeating(weights, F.col("source_id")).alias("weight"),
        repeating(final, F.col("source_id")).alias("final_weight"),
        (F.col("source_size") * F.lit(float(most_passes))).alias("limit"),
    )
    everything = Window.partitionBy()
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), "source_id")
    fuller = by_level.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # the level if exactly the sources before this one are at their limits
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(fuller), F.lit(0.0))) / F.sum(
        "weight"
    ).over(rest)
    tried = sources.withColumn("level", level)
    place = F.struct(F.col("limit") / F.col("weight"), "source_id", "level")
    first = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), place)).over(everything)
    return tried.withColumn("target", F.least("limit", first["level"] * F.col("weight"))).drop(
        "level", "limit", "weight"
    )


def moment(share: Column, final_weight: Column) -> Column:
    """When (0 to 1) the given share of a source's target has been asked for.

    With a weight of 1 + (f - 1) t at time t, the share asked for until t is
    (t + (f - 1) t^2 / 2) / ((1 + f) / 2). This solves it for t, in the form
    that also holds for f = 1.
    """
    asked = share * (1 + final_weight) / 2
    return 2 * asked / (1 + F.sqrt(F.greatest(1 + 2 * (final_weight - 1) * asked, F.lit(0.0))))


def mixed(rows: DataFrame, order: list[str], seed: int = 0) -> DataFrame:
    """``rows`` with what the mix takes of each, range-sorted by ``position``.

    ``rows`` has ``source``, ``size`` (words, not null) and the columns in
    ``order``, which identify a row. Added are ``source_size``, ``target``,
    ``taken`` (words, repeats counted) and ``positions``, the moment of each
    pass, ``position`` being the first. A source is passed over whole as
    often as its target allows, then once more up to the document at which
    the target is reached, of which the beginning is taken. Documents that
    aren't taken have no positions and come last. Empty documents are taken
    with nothing. A source whose documents are all empty has target 0.
    """
    rows = stored(rows)
    sources = source_targets(rows).select("source", "source_id", "source_size", "target", "final_weight")
    known = rows.join(sources.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source")))
    mixing = F.xxhash64(*order, F.lit(seed))
    placed = with_running_total(
        known.drop("__source"), "start", F.col("size"), ["source_id"], F.pmod(mixing, F.lit(PARTS)), order
    )
    wanted = F.round("target").cast("long")
    full = F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(0)
    left = wanted - full * F.col("source_size")
    extra = F.greatest(F.lit(0), F.least(F.col("size"), left - F.col("start")))
    counted = placed.withColumns({"full": full.cast("long"), "extra": extra.cast("long")})
    passes = F.col("full") + F.when(F.col("extra") > 0, 1).otherwise(0)
    numbers = F.when(passes > 0, F.sequence(F.lit(0).cast("long"), passes - 1)).otherwise(
        F.array().cast("array<bigint>")
    )
    share = lambda k: (k * F.col("source_size") + F.col("start")) / F.greatest("target", F.lit(1.0))
    result = counted.withColumns(
        {
            "taken": F.col("full") * F.col("size") + F.col("extra"),
            "positions": F.transform(numbers, lambda k: moment(F.least(share(k), F.lit(1.0)), F.col("final_weight"))),
        }
    )
    columns = [*rows.columns, "source_size", "target", "taken", "extra", "positions"]
    first = F.try_element_at("positions", F.lit(1))
    ranged = result.select(*columns, first.alias("position"))
    return ranged.sort(F.col("position").asc_nulls_last(), *order)


def document_rows(docs: DataFrame) -> DataFrame:
    """Id, source, size in words and hash of each document, without its text."""
    text = F.coalesce("text", F.lit(""))
    size = F.regexp_count(text, F.lit(WORD)).cast("long")
    return docs.select("doc_id", "source", size.alias("size"), F.xxhash64(text).alias("text_hash"))


def beginning(text: Column, words: Column) -> Column:
    """The first ``words`` words of a text with the white space before each."""
    pieces = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    return F.array_join(F.slice(pieces, F.lit(1), words.cast("int")), "")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix presents them: in training order, once for every pass that takes them.

    Documents that the mix does not take are left out. Where a source's
    target ends within a document, its last pass has the beginning only.
    """
    same = Window.partitionBy("__id", "__hash").orderBy(F.lit(0))
    rows = mixed(document_rows(docs), ["doc_id", "text_hash"])
    chosen = rows.where(F.size("positions") > 0).select(
        F.coalesce("doc_id", F.lit(-1)).alias("__id"), F.col("text_hash").alias("__hash"), "size", "extra", "positions"
    )
    text = F.coalesce("text", F.lit(""))
    keyed = docs.withColumns({"__id": F.coalesce("doc_id", F.lit(-1)), "__hash": F.xxhash64(text)})
    # repeated rows are told apart by number
    keyed, chosen = (x.withColumn("__copy", F.row_number().over(same)) for x in (keyed, chosen))
    renamed = chosen.withColumnsRenamed({"size": "__size", "extra": "__extra", "positions": "__positions"})
    passes = keyed.join(renamed, ["__id", "__hash", "__copy"]).select(
        *[F.col(c) for c in docs.columns], "__size", "__extra", F.size("__positions").alias("__passes"), F.posexplode("__positions").alias("__pass", "__position")
    )
    cut = (F.col("__pass") == F.col("__passes") - 1) & F.col("__extra").between(1, F.col("__size") - 1)
    taken = passes.withColumn("text", F.when(cut, beginning(F.col("text"), F.col("__extra"))).otherwise(F.col("text")))
    return taken.sort("__position", "doc_id").select(*docs.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, in the order of training."""
    rows = document_rows(read_table(spark, folder, "documents"))
    return mixed(rows, ["doc_id", "text_hash"]).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )
