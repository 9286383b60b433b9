"""Text expressions: tokenisers, n-grams, stop words and HTML stripping, all JVM-side."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.parsing import col_of

# The white-space characters of Java's \s: space, tab, newline, vertical tab, form feed, carriage return.
ASCII_SPACE = "[ \\t\\n\\x0B\\f\\r]"
# Runs of characters that are not Unicode letters or digits.
NON_ALNUM = "[^\\p{L}\\p{N}]+"
# Runs of characters that are not Unicode letters.
NON_LETTER = "[^\\p{L}]+"
# Runs of characters other than ASCII letters, digits and underscore (Java's \W).
NON_WORD = "[^a-zA-Z0-9_]+"


_STOP_WORDS_FILE = Path(__file__).with_name("english_stop_words.txt")


def english_stop_words() -> list[str]:
    """The English stop-word list bundled with Spark ML (the default of ``StopWordsRemover``).

    Kept as a text file beside this module, one word per line in Spark's
    order, so it can be used without a running session.
    """
    return [w for w in _STOP_WORDS_FILE.read_text(encoding="utf-8").split("\n") if w]


def split_tokens(c: Column | str, pattern: str) -> Column:
    """Lower-cased pieces between matches of ``pattern``, empty pieces dropped."""
    return F.filter(F.split(F.lower(col_of(c)), pattern), lambda t: t != "")


def word_tokens(c: Column | str) -> Column:
    """Lower-cased runs of Unicode letters or digits."""
    return split_tokens(c, NON_ALNUM)


def letter_tokens(c: Column | str) -> Column:
    """Lower-cased runs of Unicode letters."""
    return split_tokens(c, NON_LETTER)


def whitespace_token_count(c: Column | str) -> Column:
    """Pieces of the lower-cased text split at each single white-space character, as a Java split.

    Empty pieces between adjacent white space count, trailing empty pieces do
    not, and '' is one empty piece (so all-white-space text has none).
    """
    t = col_of(c)
    pieces = F.size(F.split(t, ASCII_SPACE, -1))
    trailing = F.length(t) - F.length(F.regexp_replace(t, ASCII_SPACE + "+$", ""))
    only_space = t.rlike("^" + ASCII_SPACE + "+$")
    return F.when(t.isNull(), F.lit(None).cast("int")).when(t == "", F.lit(1)).when(only_space, F.lit(0)).otherwise(
        pieces - trailing
    ).cast("int")


def whitespace_tokens(c: Column | str) -> Column:
    """Lower-cased pieces split on runs of white space, empties dropped."""
    return split_tokens(c, ASCII_SPACE + "+")


def without(tokens: Column, words: list[str]) -> Column:
    """Tokens not in ``words`` (a literal array, so the test stays inside generated code)."""
    stop = F.array(*[F.lit(w) for w in words])
    return F.filter(tokens, lambda t: ~F.array_contains(stop, t))


def bigrams(tokens: Column) -> Column:
    """Adjacent token pairs joined by one space; none when there are fewer than two tokens.

    ``tokens`` should be a column reference: an inline expression would be
    evaluated again for every pair.
    """
    n = F.size(tokens)
    return F.when(
        n >= 2,
        F.transform(F.sequence(F.lit(0), n - 2), lambda i: F.concat(F.get(tokens, i), F.lit(" "), F.get(tokens, i + 1))),
    ).otherwise(F.array().cast("array<string>"))


_SCRIPT_STYLE = r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>"
_COMMENT = r"(?s)<!--.*?-->"
_TAG = r"(?s)<[^>]*>"
_PARKED_AMP = "\ue000"


def html_to_text(c: Column | str) -> Column:
    """Plain text of HTML: scripts, styles and comments removed with their content, tags removed,
    then entities decoded (&lt; &gt; &quot; &#39; &nbsp; and numeric &#N;; &amp; last).

    A regular-expression pass, so malformed markup is handled approximately;
    a script ends only at its own closing tag, so '</p>' inside it goes too.
    """
    s = F.regexp_replace(col_of(c), _SCRIPT_STYLE, "")
    s = F.regexp_replace(s, _COMMENT, "")
    s = F.regexp_replace(s, _TAG, "")
    # Each entity is decoded once: '&amp;' is parked on a private-use character
    # until the end so that '&amp;lt;' becomes '&lt;' and not '<'.
    s = F.replace(s, F.lit("&amp;"), F.lit(_PARKED_AMP))
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", "\u00a0")):
        s = F.replace(s, F.lit(ent), F.lit(ch))
    s = decode_numeric_entities(s)
    return F.replace(s, F.lit(_PARKED_AMP), F.lit("&"))


def decode_numeric_entities(s: Column) -> Column:
    """Replace each decimal entity &#N; by the character with code point N."""
    pieces = F.split(s, "&#")
    head = F.get(pieces, 0)
    tail = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0)))

    def decode(p: Column) -> Column:
        m = F.regexp_extract(p, r"^([0-9]{1,7});", 1)
        code = m.try_cast("int")
        ok = (m != "") & code.isNotNull() & (code <= 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
        return F.when(ok, F.concat(code_point(code), F.substring(p, F.length(m) + 2, 1 << 30))).otherwise(
            F.concat(F.lit("&#"), p)
        )

    return F.concat(head, F.array_join(F.transform(tail, decode), ""))


def code_point(code: Column) -> Column:
    """The character with Unicode code point ``code`` (``chr`` only covers 0-255)."""
    return F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
