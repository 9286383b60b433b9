"""Social-stream jobs over raw captured lines: parsing, hashtags, redeliveries, lateness, sentiment.

Raw lines mix JSON message objects, relay-log lines, status lines and
truncated JSON. :func:`parse_messages` is the single typed reading used by
every job (and by the streaming jobs, which apply it to each micro-batch).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import text as tx
from tessera.operators.relational import subtract_all
from tessera.session import run_folder, work_root
from tessera.sources.files import scan_text, sink_text
from tessera.sources.tables import load

# created_at as sent, e.g. 'Fri Jun 14 08:01:11 +0000 2024'; the weekday is dropped before parsing.
CREATED_AT_PATTERN = "MMM dd HH:mm:ss Z yyyy"
STATUS_PREFIXES = ("Error", "Connection", "Received", "status", "keep-alive")
SEARCH_TERMS = ("spark", "#spark", "not good", "Error", "solar")
TRACKED_TERMS = ("solar storm", "solarstorm", "solar-storm")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "messages")


def _field(v: Column, path: str, type_name: str) -> Column:
    """A JSON field of the given variant type, NULL when absent or of another type."""
    got = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(got) == type_name, F.try_variant_get(v, path, type_name.lower()))


def with_parsed(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the parsed fields of each line and ``is_message``.

    A line is a message when it parses as a JSON object whose ``id`` is an
    integer and whose ``text`` is a string. Parsing uses the variant type, so
    field types are checked rather than coerced.
    """
    # Parse once into a column; every field is read from it. A path like $.id only
    # resolves on an object, so a found id also proves the line is a JSON object.
    parsed = lines.withColumn("_v", F.try_parse_json(F.col(line_col)))
    v = F.col("_v")
    fields = parsed.select(
        "*",
        _field(v, "$.id", "BIGINT").alias("id"),
        _field(v, "$.created_at", "STRING").alias("_created"),
        _field(v, "$.user.screen_name", "STRING").alias("screen_name"),
        _field(v, "$.lang", "STRING").alias("lang"),
        _field(v, "$.text", "STRING").alias("text"),
    ).drop("_v")
    return fields.select(
        *[c for c in lines.columns],
        (F.col("id").isNotNull() & F.col("text").isNotNull()).alias("is_message"),
        "id",
        F.try_to_timestamp(F.substring("_created", 5, 1 << 20), F.lit(CREATED_AT_PATTERN)).alias("created_at"),
        "screen_name",
        "lang",
        "text",
    )


MESSAGE_COLUMNS = ["seq", "received_at", "id", "created_at", "screen_name", "lang", "text"]


def parse_messages(lines: DataFrame) -> DataFrame:
    """Typed message rows of the lines that are valid message objects (redeliveries kept)."""
    return with_parsed(lines).where("is_message").select(*MESSAGE_COLUMNS)


def message_json_extract(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse raw lines into typed messages; non-message lines are written aside with their seq."""
    parsed = with_parsed(messages(spark, data_dir))
    out = out_dir or run_folder(spark, "message_extract")
    parsed.where(~F.col("is_message")).select("seq", "received_at", "line").write.parquet(
        f"{out}/quarantine"
    )
    return parsed.where("is_message").select(*MESSAGE_COLUMNS)


def first_deliveries(msgs: DataFrame) -> DataFrame:
    """Each message id once, as first delivered (smallest seq).

    All columns travel with the aggregation, so select only what is needed first.
    """
    cols = [c for c in msgs.columns if c not in ("id",)]
    first = msgs.groupBy("id").agg(F.min_by(F.struct(*cols), "seq").alias("m"))
    return first.select("id", *[F.col(f"m.{c}").alias(c) for c in cols])


def unique_messages(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """First deliveries with all columns, or with id, seq and the named ones."""
    msgs = parse_messages(messages(spark, data_dir))
    return first_deliveries(msgs.select("id", "seq", *columns) if columns else msgs)


# --------------------------------------------------------------------------- hashtags

def hashtags(text: Column) -> Column:
    """Tokens split on single spaces that start with '#', lower-cased (trailing punctuation kept)."""
    return F.transform(F.filter(F.split(text, " "), lambda t: t.startswith("#")), lambda t: F.lower(t))


def hashtag_counts_of(msgs: DataFrame) -> DataFrame:
    per_msg = (
        msgs.select("id", F.explode(hashtags(F.col("text"))).alias("tag"))
        .groupBy("tag", "id")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return per_msg.groupBy("tag").agg(F.sum("c").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("messages"))


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each hashtag and the number of distinct messages holding it.

    Two aggregations, (tag, message) then tag, instead of a count-distinct, so
    the hot hashtag never needs its message ids in one set.
    """
    return hashtag_counts_of(unique_messages(spark, data_dir, "text"))


# --------------------------------------------------------------------------- delivery reports

def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message ids delivered more than once, with first and last seq and whether the payloads match."""
    lines = with_parsed(messages(spark, data_dir)).where("is_message")
    return (
        lines.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            (F.min("line") == F.max("line")).alias("same_payload"),
        )
        .where(F.col("deliveries") >= 2)
    )


def late_message_counts(spark: SparkSession, data_dir: str, late_seconds: int = 60) -> DataFrame:
    """Per ten-minute arrival window: messages, those arriving over a minute after creation, worst lag."""
    m = unique_messages(spark, data_dir, "received_at", "created_at").where(F.col("created_at").isNotNull())
    lag = (F.unix_micros("received_at") - F.unix_micros("created_at")) / F.lit(1_000_000.0)
    return (
        m.groupBy(F.window("received_at", "10 minutes").start.alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(lag > late_seconds).alias("late"),
            F.floor(F.max(lag)).cast("bigint").alias("max_lag"),
        )
    )


def message_lines_matching(spark: SparkSession, data_dir: str, terms: tuple[str, ...] = SEARCH_TERMS) -> DataFrame:
    """For each search term, the raw lines containing it (case-sensitive), all terms in one pass."""
    counts = messages(spark, data_dir).agg(*[F.count_if(F.col("line").contains(t)).alias(f"t{i}") for i, t in enumerate(terms)])
    rows = [F.struct(F.lit(t).alias("term"), F.col(f"t{i}").alias("lines")) for i, t in enumerate(terms)]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def message_lines_starting(spark: SparkSession, data_dir: str, prefixes: tuple[str, ...] = STATUS_PREFIXES) -> DataFrame:
    """Raw lines that begin with one of the status-line words (anchored at the first character)."""
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.col("line").startswith(p)
    return messages(spark, data_dir).where(cond).select("seq", "line")


CAPTURE_NEW_LINES_CHECK = r"""
WITH l AS (SELECT received_at > (SELECT max(received_at) FROM messages) - INTERVAL 1 HOUR AS recent,
                  unnest(regexp_split_to_array(line, '\r\n|\r|\n')) AS line FROM messages),
e AS (SELECT DISTINCT line FROM l WHERE NOT recent)
SELECT line, count(*) AS copies FROM l WHERE recent AND line <> '' AND line NOT IN (SELECT line FROM e) GROUP BY line
"""


def capture_new_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines of the capture's last hour that never came before it, with how often they occur in it.

    Recent and earlier lines are kept as two folders of compressed text files, and the answer is worked
    out from these. Recent lines are counted before the earlier ones are taken away, so that a line that
    fills the capture is compared once.
    """
    lines = messages(spark, data_dir).select("received_at", "line")
    edge = F.lit(lines.agg(F.max("received_at") - F.expr("INTERVAL 1 HOUR")).first()[0])
    out = out_dir or run_folder(spark, "capture_lines")
    sink_text(lines.where(F.col("received_at") > edge).select("line"), f"{out}/recent", compression="gzip")
    sink_text(lines.where(F.coalesce(F.col("received_at") <= edge, F.lit(True))).select("line"), f"{out}/earlier", compression="gzip")
    recent, earlier = (scan_text(spark, f"{out}/{part}").withColumnRenamed("value", "line").where("line <> ''") for part in ("recent", "earlier"))
    counted = recent.groupBy("line").agg(F.count(F.lit(1)).alias("copies"))
    return subtract_all(counted, earlier.distinct(), on=["line"])


def relay_text(line: Column) -> Column:
    """The text inside a relay-log line b'...': only the outer wrapper is removed."""
    return F.substring(line, 3, F.length(line) - 3)


def is_relay_line(line: Column) -> Column:
    return line.startswith("b'") & line.endswith("'") & (F.length(line) >= 3)


def message_log_cleaning(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recover message texts from relay-log lines and write them as text, one message per line."""
    line = F.col("line")
    cleaned = messages(spark, data_dir).where(is_relay_line(line)).select("seq", relay_text(line).alias("text"))
    out = out_dir or f"{run_folder(spark, 'message_log')}/texts"
    cleaned.select("text").write.text(out)
    return cleaned


# --------------------------------------------------------------------------- sentiment and language

NEGATION = "not"
NEGATION_FACTOR = -0.5


def word_scores(msgs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Every letter token of ``text`` with its lexicon polarity and subjectivity, NULL for other words.

    A word after "not" has its polarity turned round and halved, so each token travels with the one before
    it to the join. The other columns of ``msgs`` are kept, and a text without tokens has one row.
    """
    others = [c for c in msgs.columns if c != "text"]
    tokens = msgs.select(*others, tx.letter_tokens("text").alias("tokens"))
    before = F.concat(F.array(F.lit(None).cast("string")), F.col("tokens"))
    pairs = tokens.select(*others, F.explode_outer(F.arrays_zip(F.col("tokens").alias("word"), before.alias("before"))).alias("p"))
    scored = pairs.select(*others, "p.word", "p.before").join(lexicon, "word", "left")
    polarity = F.when(F.col("before") == NEGATION, F.col("polarity") * NEGATION_FACTOR).otherwise(F.col("polarity"))
    return scored.select(*others, polarity.alias("polarity"), "subjectivity")


def sentiment_scores(msgs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Mean lexicon polarity and subjectivity of each message's letter tokens, with simple negation."""
    return word_scores(msgs.select("id", "text"), lexicon).groupBy("id").agg(
        F.count("polarity").cast("int").alias("hits"),
        F.coalesce(F.avg("polarity"), F.lit(0.0)).alias("polarity"),
        F.coalesce(F.avg("subjectivity"), F.lit(0.0)).alias("subjectivity"),
    )


def message_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity and subjectivity of each message from the word lexicon."""
    lexicon = load(spark, data_dir, "lexicon").select("word", "polarity", "subjectivity")
    return sentiment_scores(unique_messages(spark, data_dir, "text"), lexicon)


GUESS_LANGUAGES = {"en": "english", "fr": "french", "de": "german", "es": "spanish"}


def message_language_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guess each message's language from how many of its words are stop words of each language.

    Uses Spark ML's bundled stop-word lists; the language with the most hits
    wins (ties alphabetical), NULL when no stop word occurs. The declared
    ``lang`` is kept beside the guess for comparison.
    """
    from pyspark.ml.feature import StopWordsRemover

    msgs = unique_messages(spark, data_dir, "lang", "text")
    tok = tx.letter_tokens("text")
    scores = []
    for code, name in sorted(GUESS_LANGUAGES.items()):
        words = F.array(*[F.lit(w) for w in StopWordsRemover.loadDefaultStopWords(name)])
        scores.append(F.struct(F.size(F.filter(tok, lambda t: F.array_contains(words, t))).alias("hits"), F.lit(code).alias("lang")))
    best = F.array_min(F.array(*[F.struct((-s["hits"]).alias("neg"), s["lang"].alias("lang"), s["hits"].alias("hits")) for s in scores]))
    return msgs.select(
        "id",
        F.when(best["hits"] > 0, best["lang"]).alias("guess"),
        best["hits"].cast("int").alias("stop_word_hits"),
        F.col("lang").alias("declared_lang"),
    )


# --------------------------------------------------------------------------- DuckDB statements of the answers

_DUCK_MSG = r"""
WITH l AS (SELECT seq, received_at, line, json_valid(line) AS ok FROM messages),
j AS (SELECT seq, received_at, line,
             CASE WHEN ok AND json_type(line) = 'OBJECT' AND json_type(line, '$.id') IN ('BIGINT', 'UBIGINT')
                       AND json_type(line, '$.text') = 'VARCHAR' THEN true ELSE false END AS is_message
      FROM l),
m AS (SELECT seq, received_at, line, CAST(json_extract(line, '$.id') AS BIGINT) AS id,
             CAST(try_strptime(substr(CASE WHEN json_type(line, '$.created_at') = 'VARCHAR'
                                           THEN json_extract_string(line, '$.created_at') END, 5),
                               '%b %d %H:%M:%S %z %Y') AS TIMESTAMPTZ) AS created_at,
             CASE WHEN json_type(line, '$.user.screen_name') = 'VARCHAR'
                  THEN json_extract_string(line, '$.user.screen_name') END AS screen_name,
             CASE WHEN json_type(line, '$.lang') = 'VARCHAR' THEN json_extract_string(line, '$.lang') END AS lang,
             json_extract_string(line, '$.text') AS text
      FROM j WHERE is_message),
u AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1)
"""

MESSAGE_JSON_EXTRACT_CHECK = _DUCK_MSG + "SELECT seq, received_at, id, created_at, screen_name, lang, text FROM m"

HASHTAG_COUNTS_CHECK = _DUCK_MSG + r""",
t AS (SELECT id, lower(unnest(string_split(text, ' '))) AS tag FROM u)
SELECT tag, count(*) AS occurrences, count(DISTINCT id) AS messages FROM t WHERE starts_with(tag, '#') GROUP BY tag
"""

REDELIVERED_MESSAGES_CHECK = _DUCK_MSG + r"""
SELECT id, count(*) AS deliveries, min(seq) AS first_seq, max(seq) AS last_seq, count(DISTINCT line) = 1 AS same_payload
FROM m GROUP BY id HAVING count(*) >= 2
"""

LATE_MESSAGE_COUNTS_CHECK = _DUCK_MSG + r""",
x AS (SELECT received_at, (epoch_us(received_at) - epoch_us(created_at)) / 1e6 AS lag FROM u WHERE created_at IS NOT NULL)
SELECT time_bucket(INTERVAL 10 MINUTE, received_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       count(*) AS messages, count(*) FILTER (WHERE lag > 60) AS late, CAST(floor(max(lag)) AS BIGINT) AS max_lag
FROM x GROUP BY 1
"""

MESSAGE_LINES_MATCHING_CHECK = r"""
SELECT t.term, (SELECT count(*) FROM messages WHERE contains(line, t.term)) AS lines
FROM (VALUES ('spark'), ('#spark'), ('not good'), ('Error'), ('solar')) t(term)
"""

MESSAGE_LINES_STARTING_CHECK = r"""
SELECT seq, line FROM messages
WHERE starts_with(line, 'Error') OR starts_with(line, 'Connection') OR starts_with(line, 'Received')
   OR starts_with(line, 'status') OR starts_with(line, 'keep-alive')
"""

MESSAGE_LOG_CLEANING_CHECK = r"""
SELECT seq, substr(line, 3, length(line) - 3) AS text FROM messages
WHERE starts_with(line, 'b''') AND ends_with(line, '''') AND length(line) >= 3
"""

MESSAGE_SENTIMENT_CHECK = _DUCK_MSG + r""",
tk AS (SELECT id, list_filter(regexp_split_to_array(lower(text), '[^\p{L}]+'), lambda x: x <> '') AS t FROM u),
x AS (SELECT id, t[i] AS w, CASE WHEN i > 1 THEN t[i - 1] END AS prev FROM tk, range(1, len(t) + 1) g(i)),
h AS (SELECT x.id, CASE WHEN x.prev = 'not' THEN l.polarity * -0.5 ELSE l.polarity END AS p, l.subjectivity AS s
      FROM x JOIN lexicon l ON l.word = x.w)
SELECT tk.id, CAST(count(h.p) AS INTEGER) AS hits, coalesce(avg(h.p), 0.0) AS polarity,
       coalesce(avg(h.s), 0.0) AS subjectivity
FROM tk LEFT JOIN h ON h.id = tk.id GROUP BY tk.id
"""


MESSAGE_MOOD_CHECK = _DUCK_MSG + r""",
tk AS (SELECT id, received_at, lang, list_filter(regexp_split_to_array(lower(text), '[^\p{L}]+'), lambda x: x <> '') AS t FROM u),
x AS (SELECT id, t[i] AS w, CASE WHEN i > 1 THEN t[i - 1] END AS prev FROM tk, range(1, len(t) + 1) g(i)),
h AS (SELECT x.id, avg(CASE WHEN x.prev = 'not' THEN l.polarity * -0.5 ELSE l.polarity END) AS p
      FROM x JOIN lexicon l ON l.word = x.w GROUP BY x.id)
SELECT time_bucket(INTERVAL 10 MINUTE, received_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start, lang,
       count(*) AS messages, count(p) AS scored, avg(p) AS mean_polarity
FROM tk LEFT JOIN h USING (id) GROUP BY 1, 2
"""

MESSAGE_ACCOUNT_ACTIVITY_CHECK = _DUCK_MSG + r""",
tk AS (SELECT id, screen_name, text, list_filter(regexp_split_to_array(lower(text), '[^\p{L}]+'), lambda x: x <> '') AS t FROM u),
x AS (SELECT id, t[i] AS w, CASE WHEN i > 1 THEN t[i - 1] END AS prev FROM tk, range(1, len(t) + 1) g(i)),
h AS (SELECT x.id, CASE WHEN x.prev = 'not' THEN l.polarity * -0.5 ELSE l.polarity END AS p
      FROM x JOIN lexicon l ON l.word = x.w),
s AS (SELECT tk.id, any_value(tk.screen_name) AS screen_name,
             len(list_filter(string_split(any_value(tk.text), ' '), lambda y: starts_with(y, '#'))) AS tags,
             coalesce(avg(h.p), 0.0) AS polarity
      FROM tk LEFT JOIN h ON h.id = tk.id GROUP BY tk.id),
a AS (SELECT screen_name, count(*) AS messages, sum(tags)::BIGINT AS hashtags, avg(polarity) AS mean_polarity
      FROM s GROUP BY screen_name)
SELECT *, messages / sum(messages) OVER () AS share FROM a
"""


def message_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: messages, hashtag occurrences, mean polarity, and its share of all messages.

    Messages are counted once (first delivery); messages without a screen name
    are grouped under NULL. All three figures come from one aggregation by
    account after a per-message projection, so the busiest account (a large
    share of messages) is combined map-side like any other.
    """
    msgs = unique_messages(spark, data_dir)
    lexicon = load(spark, data_dir, "lexicon").select("word", "polarity", "subjectivity")
    scores = sentiment_scores(msgs, lexicon).select("id", "polarity")
    per_msg = msgs.select("id", "screen_name", F.size(hashtags(F.col("text"))).alias("tags")).join(scores, "id")
    per_account = per_msg.groupBy("screen_name").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("tags").cast("bigint").alias("hashtags"),
        F.avg("polarity").alias("mean_polarity"),
    )
    # One row per account, saved once: the grand total is then a cheap pass over it.
    work_root(spark)
    per_account = per_account.checkpoint()
    total = per_account.agg(F.sum("messages")).first()[0] or 0
    return per_account.withColumn("share", F.try_divide(F.col("messages"), F.lit(total)))
