"""Document fingerprints from spot signatures: chains of content words that follow common words.

Common words are spread evenly through running text and rare in menus, lists and adverts, so the words
after them stand for what a page says. A fingerprint is the set of a text's chains. Two fingerprints are
alike by the share of chains they have in common (Jaccard). That can't exceed the ratio of the sets' sizes,
so near-duplicates are searched only among sets of about the same size, and ``likeness`` passes over pairs
that can't reach the least value.

Everything here is made of Spark SQL functions.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import components, read, running_total, save, shuffle_width
from tessera.operators.joins import lookup_join

#: Very common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was were with "
    "das dem den der des die ein eine einem einen einer es im ist mit nicht sich und von zu "
    "au aux ce dans elle est et il la le les par pas pour que qui sur un une "
    "como con del el ella en los las lo más no para por se su una y"
).split()


LEAST = 0.8  # similarity from which two fingerprints are linked
COMMON = 5  # signatures in so many sets are looked for last
FEW = 1  # comparisons for each place of a set that may be left when all of them are made
CLASSES = 8  # classes of length between a set and the shortest that it can be alike to
GAP = 8  # after so many content words in a row the next chain starts without a common word


def add_signatures(df: DataFrame, text_col: str, name: str, anchors=tuple(ANCHORS)) -> DataFrame:
    """Add ``name``: sorted 32-bit hashes, one for each chain of two content words after a common word.

    Long runs without common words, as in lists, start chains at fixed distances. A text too short for
    a chain gives its pairs of neighbouring words, one of a single word that word, and one without
    letters or digits its characters. NULL and empty texts give an empty set.
    """
    text, words, chains = F.col(text_col), F.col("_words"), F.col("_chains")
    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    short = f"(?=[^ ]{{1,{max(map(len, anchors))}}} )"  # passes over longer words without trying the list
    marked = F.regexp_replace(words, f" {short}(?:{'|'.join(sorted(set(anchors)))})(?= )", "#")
    pairs = F.regexp_extract_all(words, F.lit("(?<= )(?=([^ ]+ [^ ]+))[^ ]"), F.lit(1))
    marked = F.regexp_replace(marked, f"((?: [^ #]+){{{GAP}}})(?= )", "$1#")
    only = F.when(F.trim(words) != "", F.array(F.trim(words))).otherwise(F.array(text))
    found = F.when(F.coalesce(F.length(text), F.lit(0)) == 0, F.array().cast("array<string>")).otherwise(
        F.coalesce(F.when(F.size(chains) > 0, chains), F.when(F.size(pairs) > 0, pairs), only)
    )
    # Steps of their own, so that each is worked out once.
    steps = df.withColumn("_words", plain).withColumn("_chains", F.regexp_extract_all(marked, F.lit("# (?=([^ #]+#* [^ #]+))"), F.lit(1)))
    steps = steps.withColumn("_found", found).drop("_words", "_chains")
    return steps.withColumn(name, F.sort_array(F.array_distinct(F.transform("_found", lambda chain: F.hash(chain))))).drop("_found")


def fingerprint(signs: Column) -> Column:
    """The set as text: eight hex digits for each signature."""
    digits = F.transform(signs, lambda s: F.lpad(F.right(F.hex(s), F.lit(8)), 8, "0"))
    return F.lower(F.array_join(digits, ""))


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two sets, 0 where it is below ``least``; two empty sets are alike.

    Sets are intersected only when the ratio of their sizes allows ``least``.
    """
    few, many = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    jaccard = shared / (few + many - shared)
    possible = (few > 0) & (few >= least * many)
    found = F.when(many == 0, 1.0).when(possible, jaccard).otherwise(0.0)
    return F.when(found >= least, found).otherwise(0.0) if least else found


def meeting_places(sets: DataFrame, least: float) -> DataFrame:
    """Where sets meet that can be alike: (place, set, size, at, side), ``at`` being the signature's position.

    Two sets that are alike share one of their first ``size - least * size + 1`` signatures, whatever the order;
    here rare ones come first, so few others have them. Sets are dealt into classes of length, and a place is a
    signature with two classes. All that two sets share comes after the first signature they share, so a set only
    goes to places where enough of it is left to be alike to the shortest set of the other class. Near copies with
    many words of their own thus stay away from each other, however many there are.

    ``side`` is -1 for sets of the place's shorter class, 1 for those of the longer one, and 0 if both are the same.
    """
    signs = sets.select("set", F.explode("signs").alias("sign"))
    often = signs.groupBy("sign").agg(F.count("*").alias("n")).where(F.col("n") >= COMMON)
    often = save(often.select("sign", F.floor(F.log2("n")).cast("int").alias("rank")), "common_signatures")
    common = lookup_join(signs, often, "sign", "inner").groupBy("set").agg(F.sort_array(F.collect_list(F.struct("rank", "sign"))).alias("common"))
    rows = sets.join(common, "set", "left").withColumn("common", F.coalesce("common.sign", F.array().cast("array<int>")))
    size = F.size("signs")
    first = F.slice(F.concat(F.array_except("signs", "common"), "common"), 1, size - F.ceil(least * size - 1e-9).cast("int") + 1)
    firsts = rows.where(size > 0).select("set", size.alias("size"), F.posexplode(first).alias("at", "sign"))
    shared = firsts.withColumn("n", F.count("*").over(Window.partitionBy("sign"))).where("n > 1")
    step = math.log(1 / least) / CLASSES + 1e-9
    kinds = shared.withColumn("kind", F.floor(F.log("size") / step + 1e-9).cast("int"))
    kinds = kinds.withColumn("other", F.explode(F.sequence(F.col("kind") - CLASSES, F.col("kind") + CLASSES)))
    shortest = F.greatest(F.ceil(F.exp(F.col("other") * step) - 1e-6), F.ceil(least * F.col("size") - 1e-9))
    kinds = kinds.where(F.col("size") - F.col("at") >= least / (1 + least) * (F.col("size") + shortest) - 1e-9)
    kinds = kinds.withColumn("side", F.signum(F.col("kind") - F.col("other")).cast("int"))
    kinds = kinds.withColumn("low", F.least("kind", "other")).withColumn("high", F.greatest("kind", "other"))
    # Rows of a signature are together already, so places where no two sets meet go before anything is written.
    here = Window.partitionBy("sign", "low", "high")
    kinds = kinds.select("*", F.count("*").over(here).alias("sets"), F.min("side").over(here).alias("least"), F.max("side").over(here).alias("most"))
    return kinds.where("sets > 1 AND least = -most").select(F.xxhash64("sign", "low", "high").alias("place"), "set", "size", "at", "side")


def alike_pairs(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets have a similarity of at least ``least``."""
    side = lambda name: sets.select(F.col("set").alias(name), F.col("signs").alias(f"signs_{name}"))
    both = pairs.distinct().join(side("a"), "a").join(side("b"), "b")
    return both.where(likeness(F.col("signs_a"), F.col("signs_b"), least) >= least).select("a", "b")


def linked_sets(sets: DataFrame, least: float = LEAST) -> DataFrame:
    """(node, component): groups of the distinct ``sets`` (set, signs) that are linked by a similarity of ``least``.

    Groups are those of all links, but pairs within a group needn't all be made: in each round, the sets that meet
    in a place are compared with one of them, one with few signatures of its own, and grouped. Once few pairs are
    left between different groups, or a round leaves over half of them, all that are left are compared.
    """
    places = save(meeting_places(sets, least), "signature_places")
    groups = sets.sparkSession.createDataFrame([], "node bigint, component bigint")
    turn, before = 0, float("inf")
    # Where two sets share their first signature, all that they have in common comes after it.
    rest = F.least(F.col("size") - F.col("at"), F.col("other_size") - F.col("other_at"))
    fits = rest >= least / (1 + least) * (F.col("size") + F.col("other_size")) - 1e-9
    while True:
        known = places.drop("group").join(groups.withColumnRenamed("node", "set"), "set", "left")
        known = known.select("place", "set", "size", "at", "side", F.coalesce("component", "set").alias("group"))
        by_group = known.groupBy("place", "group").agg(F.count("*").alias("n"), F.count_if(F.col("side") <= 0).alias("short"), F.count_if(F.col("side") >= 0).alias("long"))
        # In places of one class all sets count as short and as long, so each pair counts twice.
        twice = F.when(F.sum("short") + F.sum("long") > F.sum("n"), 2).otherwise(1)
        between = F.sum("short") * F.sum("long") - F.sum(F.col("short") * F.col("long"))
        open_ = by_group.groupBy("place").agg(F.sum("n").alias("n"), (between / twice).alias("pairs"))
        open_ = save(open_.where("pairs > 0"), "open_places")
        places = save(known.join(open_.select("place"), "place", "left_semi"), "signature_places")
        rows, left = open_.agg(F.sum("n"), F.sum("pairs")).first()
        if not rows:
            return groups
        done = left <= FEW * rows or left > before / 2
        others = places.where("side >= 0").select("place", *(F.col(c).alias(f"other_{c}") for c in ("set", "size", "at", "side", "group")))
        if done:
            # Groups meet first, then their members, so that no pair within a group is made.
            meet = places.where("side <= 0").select("place", "side", "group").distinct()
            meet = meet.join(others.select("place", "other_group").distinct(), "place")
            meet = meet.where("group < other_group OR (side < 0 AND group > other_group)").drop("side")
            pairs = places.where("side <= 0").join(meet, ["place", "group"]).join(others, ["place", "other_group"])
        else:
            one = F.min_by(F.struct("set", "size", "at", "group"), F.struct("at", F.xxhash64("set", F.lit(turn))))
            ones = places.where("side <= 0").groupBy("place").agg(one.alias("one")).select("place", "one.*")
            pairs = ones.join(others, "place").where("group <> other_group")
        pairs = pairs.where(fits).select(F.least("set", "other_set").alias("a"), F.greatest("set", "other_set").alias("b"))
        found = save(alike_pairs(pairs, sets, least), "alike_sets")
        groups = components(found.union(groups)).select("node", "component")
        if done:
            return groups
        turn, before = turn + 1, left


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = LEAST) -> DataFrame:
    """One row per document: its id, mark (a hash of its text) and component_id.

    Documents are linked when their fingerprints have a similarity of ``least`` or more; component_id is the
    smallest id reachable over links. NULL and empty texts have the same, empty fingerprint. Repeated rows each
    get a row. NULL ids name no group, so a group of NULL ids alone has a NULL component.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    made = add_signatures(rows, "text", "signs").select("id", F.xxhash64("text").alias("mark"), F.xxhash64("signs").alias("set"), "signs")
    made = save(made, "signatures")
    # Every step below looks sets up by ``set``, so they are dealt out by it once and stay so on the executors' disks.
    sets = made.groupBy("set").agg(F.first("signs").alias("signs"), F.min("id").alias("first"))
    sets = sets.repartition(shuffle_width(sets), "set").persist(StorageLevel.DISK_ONLY)
    grouped = sets.select("set", "first").join(linked_sets(sets.select("set", "signs"), least).withColumnRenamed("node", "set"), "set", "left")
    grouped = grouped.select("set", "first", F.coalesce("component", "set").alias("group"))
    names = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    named = save(grouped.join(names, "group").select("set", "component_id"), "named_sets")
    sets.unpersist()
    return made.select("id", "mark", "set").join(named, "set").select(F.col("id").alias(id_col), "mark", "component_id")


def following(docs: DataFrame) -> DataFrame:
    """For each document, which one comes next in ascending order of id; the first follows the last.

    ``docs`` has id, mark (a hash of the text) and n_chars. Rows with the same id and text are one
    document. Returns (id, mark, n_chars, next_id, next_mark).
    """
    order = running_total(docs.distinct().withColumn("one", F.lit(1)), ["id", "mark"], "one", "place").drop("one")
    count = order.agg(F.max("place")).first()[0]
    after = order.select(F.col("id").alias("next_id"), F.col("mark").alias("next_mark"), F.col("place").alias("at"))
    turn = F.when(F.col("place") == (count or 0), 0).otherwise(F.col("place") + 1)
    return order.withColumn("at", turn).join(after, "at").drop("at", "place")


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    The copy's last quarter is replaced by the beginning of the next document, so the figures show how
    well a fingerprint survives a rewrite (near_edited) and how well it tells documents apart (near_next).
    Columns: the id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next, and
    component_id, the smallest id among its near-duplicates (see ``near_duplicates``). NULL
    counts as an empty text. Repeated rows each get the same result.
    """
    kind = dict(docs.dtypes)[id_col]
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    none = F.lit(-(1 << 63))  # stands for a NULL id in joins
    rows = rows.select(F.coalesce("id", none).alias("key"), F.xxhash64("text").alias("mark"), "text")
    nexts = following(rows.select(F.col("key").alias("id"), "mark", F.length("text").alias("n_chars")))
    groups = near_duplicates(rows.select(F.nullif("key", none).alias("id"), "text"), "id").distinct()
    nexts = nexts.join(groups.withColumn("id", F.coalesce("id", none)), ["id", "mark"]).select(
        F.col("id").alias("of_id"), F.col("mark").alias("of_mark"), "next_id", "next_mark", F.floor(F.col("n_chars") / 4).cast("int").alias("cut"), "component_id"
    )
    # Both joins deal out the same columns of the texts by the same key, so the texts are shuffled once.
    same = (rows["key"] == nexts["next_id"]) & (rows["mark"] == nexts["next_mark"])
    heads = add_signatures(rows.join(nexts, same).select("of_id", "of_mark", "cut", "component_id", "text"), "text", "next_signs")
    heads = heads.select("of_id", "of_mark", "cut", "component_id", F.left("text", F.col("cut")).alias("head"), "next_signs")
    heads = heads.dropDuplicates(["of_id", "of_mark"])
    both = rows.join(heads, (rows["key"] == heads["of_id"]) & (rows["mark"] == heads["of_mark"]))
    edited = F.concat(F.left("text", F.length("text") - F.col("cut")), F.col("head"))
    made = add_signatures(both.select(F.nullif("key", none).cast(kind).alias("id"), "text", edited.alias("edited"), "next_signs", "component_id"), "text", "signs")
    made = made.select("id", F.length("text").cast("bigint").alias("n_chars"), "edited", "signs", "next_signs", "component_id")
    made = add_signatures(made.withColumn("edited_sha256", F.sha2("edited", 256)), "edited", "edited_signs")
    return made.select(
        F.col("id").alias(id_col), "n_chars", "edited_sha256",
        fingerprint(F.col("signs")).alias("fingerprint"), fingerprint(F.col("edited_signs")).alias("edited_fingerprint"),
        likeness(F.col("signs"), F.col("edited_signs")).alias("near_edited"),
        likeness(F.col("signs"), F.col("next_signs")).alias("near_next"),
        F.col("component_id").cast(kind).alias("component_id"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited copy and to the next document."""
    return edited_fingerprints(read(spark, data_dir, "documents"))
