"""Secrets in texts, told apart from widely copied examples by who else has them.

A password in a tutorial looks like a real one, but it turns up in the repositories of many owners,
whereas a live credential belongs to one. The scan finds candidates in every text, counts for each value
(by its hash) the distinct repositories and owners that hold it over the whole corpus, and gives every
finding these counts. Strings that merely look random are reported only where so few owners share them.

Everything here is made of Spark SQL functions. Texts are read once and never shuffled: what leaves the
scan is the lengths of the matches and of the text between them, and hashes of the values.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import read, save


class Kind(NamedTuple):
    name: str
    pattern: str
    group: int  # that holds the value
    least: int  # characters of the value


#: What counts as a secret by its form alone.
BASE = (
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Kind("access", "AKIA[A-Z0-9]{16,}", 0, 20),
    Kind("hex", "[0-9a-f]{24,}", 0, 24),
)
#: Long strings with digits, small and capital letters.
OPAQUE = Kind("opaque", "[A-Za-z0-9+/_-]{20,}", 0, 20)
KINDS = (*BASE, OPAQUE)

COPIED_OWNERS = 3  # a value held by so many owners is an example
HOT_SHARE = 10_000  # values with over one in so many of all findings are joined apart from the rest

FINDINGS = "array<struct<start:bigint,kind:int,end:bigint,value_sha256:string,repositories:bigint,owners:bigint>>"


def matches(text: Column, number: int, kind: Kind) -> Column:
    """Of every match in order: the characters before it since the last one, its length, and its value's hash.

    The hash is NULL where the match is no candidate, which then only counts for the places of the others.
    """
    pattern = F.lit(kind.pattern)
    whole = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    values = F.regexp_extract_all(text, pattern, F.lit(kind.group))
    good = lambda v: F.length(v) >= kind.least
    if kind is OPAQUE:
        good = lambda v: v.rlike("[0-9]") & v.rlike("[a-z]") & v.rlike("[A-Z]")
    marks = F.transform(values, lambda v: F.when(good(v), F.sha2(v, 256)))
    gaps = F.transform(F.split(text, kind.pattern, -1), F.length)
    found = F.struct(F.lit(number).alias("kind"), F.arrays_zip(gaps.alias("gap"), whole.alias("length"), marks.alias("mark")).alias("found"))
    return F.when(text.rlike(kind.pattern), found)


def candidates(scanned: DataFrame) -> DataFrame:
    """One row per candidate with its place in the text, from the saved lengths."""
    each = scanned.where(F.size("kinds") > 0).select("row", "owner", "repository", F.explode("kinds").alias("k"))
    each = each.select("row", "owner", "repository", "k.kind", F.posexplode("k.found").alias("n", "m")).where("m.length IS NOT NULL")
    each = each.select("row", "owner", "repository", "kind", "n", "m.gap", "m.length", "m.mark").repartition("row")
    passed = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy("row", "kind").orderBy("n"))
    each = each.withColumn("end", passed).where("mark IS NOT NULL").withColumn("start", F.col("end") - F.col("length"))
    # A random-looking string inside a secret of another kind is part of that.
    before = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    base = F.col("kind") < len(BASE)
    inside = ~base & (F.coalesce(F.max(F.when(base, F.col("end"))).over(before), F.lit(0)) > F.col("start"))
    return each.withColumn("inside", inside).where("NOT inside").select("row", "owner", "repository", "kind", "start", "end", "mark")


def ownership(found: DataFrame) -> DataFrame:
    """For each value: findings, distinct repositories and distinct owners, added up in steps that combine early."""
    held = found.groupBy("mark", "owner", "repository").agg(F.count("*").alias("n"))
    held = held.groupBy("mark", "owner").agg(F.sum("n").alias("n"), F.count("*").alias("repositories"))
    return held.groupBy("mark").agg(F.sum("n").alias("n"), F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id", owner_col: str = "source"
) -> DataFrame:
    """One row per document: its id and ``findings``, the secrets in its text in order.

    A finding has start and end (in characters, end exclusive), kind (a place in ``KINDS``), the SHA-256
    of the value, and how many repositories and owners hold that value. Values of ``COPIED_OWNERS`` owners
    or more are likely examples. Those of the kinds in ``BASE`` are reported all the same, as their form
    gives them away; random-looking strings only below that number.

    A NULL or empty text has no findings. Repeated rows and ids each get a row; NULL owners and
    repositories count as one each. An empty table gives an empty one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    scanned = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(owner_col).cast("string").alias("owner"),
        F.col(repository_col).cast("string").alias("repository"), F.array_compact(F.array(*[matches(text, i, k) for i, k in enumerate(KINDS)])).alias("kinds"),
    )
    scanned = save(scanned, "secret_matches")
    found = save(candidates(scanned), "secret_candidates")
    held = save(ownership(found), "secret_owners")
    # At most HOT_SHARE values can be this frequent, so they fit a broadcast, and no other value fills a task.
    hot = F.broadcast(held.where(F.col("n") * HOT_SHARE > found.count()))
    known = found.drop("owner").join(hot, "mark").unionByName(found.drop("owner").join(hot, "mark", "left_anti").join(held, "mark"))
    known = known.where((F.col("kind") < len(BASE)) | (F.col("owners") < COPIED_OWNERS))
    finding = F.struct("start", "kind", "end", F.col("mark").alias("value_sha256"), "repositories", "owners")
    known = known.groupBy("row").agg(F.sort_array(F.collect_list(finding)).alias("findings"))
    all_rows = scanned.select("row", "id").join(known, "row", "left")
    return all_rows.select(F.col("id").alias(id_col), F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings"))


def spans(findings: Column) -> Column:
    """Findings as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k.name) for k in KINDS])
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", F.get(names, f["kind"]), f["start"], f["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents. Each document stands for a repository that belongs to its source."""
    found = find_secrets(read(spark, data_dir, "documents"))
    of_kind = lambda i: F.size(F.filter("findings", lambda f: f["kind"] == i)).cast("bigint").alias(f"n_{BASE[i].name}")
    base = F.filter("findings", lambda f: f["kind"] < len(BASE))
    copied = F.size(F.filter("findings", lambda f: f["owners"] >= COPIED_OWNERS)).alias("n_copied")
    return found.select(
        "doc_id", *map(of_kind, range(len(BASE))), F.sha2(spans(base), 256).alias("base_sha256"), spans(F.col("findings")).alias("spans"), copied
    )
