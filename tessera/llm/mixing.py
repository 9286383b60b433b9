"""Mixing of sources to target weights that change over the course of training.

Every source has a target, its share of the words that training will see, and a schedule that says
when they are wanted. A source's documents, in an order of their own, are laid end to end in as many
rounds as the target needs. A document's place among the source's words, put through the inverse of
the schedule's running demand, is its position in training, and sorting all documents by position
gives the curriculum: at any time the sources stand to each other as their schedules ask.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import read, running_total, save, shuffle_width, total_over_ranges

WEIGHTS = (3.0, 1.0, 2.0)  # of the sources in order of their names, repeating
VOLUME = 1.5  # words of the mix for each word of the corpus
MOST_ROUNDS = 2.0  # how often a source's words may be used
#: Demand at the start and end of training, as multiples of its mean; sources take turns to fade in and out.
SCHEDULES = ((1.5, 0.5), (0.5, 1.5))


def n_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights=WEIGHTS, volume: float = VOLUME, most: float = MOST_ROUNDS) -> DataFrame:
    """Add target, start and end to a table of (source, source_size), one row per source.

    ``volume`` times all words are shared out by weight; a source gets at most ``most`` times its own,
    and what it can't use goes to the others by weight. Windows here run over sources, not documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(by_name) - 1
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), F.pmod(number, F.lit(len(values))) + 1)
    known = sizes.select(
        "source", "source_size", pick(weights).alias("weight"),
        pick([s[0] for s in SCHEDULES]).alias("start"), pick([s[1] for s in SCHEDULES]).alias("end"),
    )
    # In order of room per weight, the first source that has room for its share
    # sets the rate for all after it; the rates worked out at later ones are lower.
    room = F.col("source_size") * most / F.col("weight")
    order = Window.orderBy(room, F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * volume
    used = F.coalesce(F.sum(F.col("source_size") * most).over(before), F.lit(0.0))
    rated = known.withColumn("rate", (total - used) / F.sum("weight").over(after)).withColumn("room", room)
    rate = F.max(F.when(F.col("rate") <= F.col("room"), F.col("rate"))).over(Window.partitionBy())
    target = F.least(F.coalesce(rate, F.lit(float("inf"))) * F.col("weight"), F.col("source_size") * most)
    return rated.select("source", "source_size", target.alias("target"), "start", "end")


def position(share: Column, start: Column, end: Column) -> Column:
    """When (0 to 1) a source whose demand runs from ``start`` to ``end`` has used this share of its words."""
    slope = end - start
    curved = (F.sqrt(start * start + (end * end - start * start) * share) - start) / slope
    return F.when(F.abs(slope) < 1e-9, share).otherwise(curved)


def mix(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights=WEIGHTS, volume: float = VOLUME, most: float = MOST_ROUNDS, seed: int = 0, keep: tuple[str, ...] = (),
) -> DataFrame:
    """What each document contributes: one row per document.

    Columns: the id, source, size (words), source_size, target (of its source), taken (words used, with
    repeats) and position, when its first use falls in training (0 to 1; NULL if it isn't used). The
    document at which a source reaches its target gives only the words still wanted, so that taken
    adds up to the target, rounded. A NULL source is a source of its own. Documents without words are
    never used. The order within a source depends on the id, size and seed alone. The columns named in ``keep``
    are kept.
    """
    rows = docs.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(source_col).cast("string").alias("source"), n_words(F.col(text_col)).alias("size"), *keep
    )
    rows = save(rows.withColumn("turn", F.xxhash64(F.lit(seed), "id", "size")), "sizes")
    targets = save(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, volume, most), "targets")
    # All sources in one running sum, each starting where those before it in the order of names end.
    placed = running_total(rows, ["source", "turn", "id"], "size", "before")
    firsts = F.coalesce(
        F.sum("source_size").over(Window.orderBy(F.col("source").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    targets = targets.withColumn("first", firsts)
    placed = placed.join(targets, placed["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    begin, words = F.col("before") - F.col("first"), F.round("target").cast("bigint")
    used = lambda gone: F.greatest(F.lit(0), F.least(F.col("size"), words - gone - begin))
    rounds = F.sequence(F.lit(0), F.lit(max(int(-(-most // 1)) - 1, 0)))
    taken = F.aggregate(rounds, F.lit(0).cast("bigint"), lambda total, n: total + used(n * F.col("source_size")))
    at = F.when(F.col("taken") > 0, position(begin / F.greatest("target", F.lit(1.0)), F.col("start"), F.col("end")))
    return placed.withColumn("taken", taken).select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target", "taken", at.alias("position"), "start", "end", "first", "before", *keep
    )


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word."""
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0)), 1, n), "")


def in_training_order(marked: DataFrame, plan: DataFrame, text_col: str = "text", whole: bool = True) -> DataFrame:
    """The rows of ``marked`` in training order, each as often as ``plan`` uses it, and their place ``_at``.

    ``plan`` is a mix of the same rows that kept ``_mark``, a hash of all columns. Rows with the same mark are
    equal, so one of them serves for all. Columns of ``plan`` whose names begin with ``_`` are kept. Either documents are used whole, and a last
    use of less than half of one is left out, or a last use is cut to the words that are still wanted.
    """
    share = F.col("taken") / F.col("size")
    uses = (F.round(share) if whole else F.ceil(share)).cast("int")
    at = (F.col("before") - F.col("first") + F.col("n") * F.col("source_size")) / F.greatest("target", F.lit(1.0))
    copies = plan.where("taken > 0").where(uses > 0).withColumn("n", F.explode(F.sequence(F.lit(0), uses - 1)))
    left = (F.col("taken") - F.col("n") * F.col("size")).cast("int")
    order = copies.select(
        *[c for c in plan.columns if c.startswith("_")], position(F.least(at, F.lit(1.0)), F.col("start"), F.col("end")).alias("_at"),
        F.when(left < F.col("size"), left).alias("_words"),
    )
    used = marked.dropDuplicates(["_mark"]).join(order, "_mark")
    if not whole:
        text = F.col(text_col)
        used = used.withColumn(text_col, F.when(F.col("_words").isNull(), text).otherwise(first_words(text, F.col("_words"))))
    return used.drop("_words").repartitionByRange(shuffle_width(marked), "_at", "_mark").sortWithinPartitions("_at", "_mark")


def curriculum(docs: DataFrame, **options) -> DataFrame:
    """The documents in training order, each as often as the mix uses it, with the columns of ``docs``.

    Documents are used whole: a last use of less than half of a document is left out. Rows are told apart by
    a hash of all their columns, so ids may repeat or be NULL. Saved as files, the result keeps its order by
    file name and row.
    """
    marked = docs.withColumn("_mark", F.xxhash64(*docs.columns))
    return in_training_order(marked, mix(marked, keep=("_mark",), **options), options.get("text_col", "text")).select(*docs.columns)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """What training reads of each document, counted in the mixed texts: one row per document.

    Columns: doc_id, size, source_size, target, taken and position as in ``mix``, and words_before, the number of
    words that training reads before it comes to the document (NULL if it isn't used).
    """
    marked = docs.select("doc_id", "text", "source").withColumn("_mark", F.xxhash64("doc_id", "text", "source"))
    number = F.row_number().over(Window.partitionBy("_mark").orderBy("before"))  # tells equal rows apart
    plan = save(mix(marked, keep=("_mark",)).withColumn("_nth", number), "mix")
    texts = in_training_order(marked, plan, whole=False)
    read_ = save(texts.select("_mark", "_nth", "_at", n_words(F.col("text")).alias("words"), F.spark_partition_id().alias("_range")), "training_order")
    placed = total_over_ranges(read_, "_range", ["_at", "_mark", "_nth"], "words", "words_before")
    found = placed.groupBy("_mark", "_nth").agg(F.sum("words").alias("taken"), F.min("words_before").alias("words_before"))
    return plan.drop("taken").join(found, ["_mark", "_nth"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"), "position", "words_before"
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document training reads, and when."""
    return mixed_documents(read(spark, data_dir, "documents"))
