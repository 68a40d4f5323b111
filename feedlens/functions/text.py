"""Text expressions: hashtags, tokens and the text a sentiment model scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.pinning import computed_once

# A hashtag in free text: '#' then one or more Unicode letters, digits or
# underscores. Combining marks end a tag, so '#café' (precomposed) is whole.
HASHTAG_PATTERN = r"#[\p{L}\p{N}_]+"

# The HTML entities decoded in scored text, with their characters; '&amp;' is
# decoded last so that '&amp;lt;' becomes '&lt;' and not '<'.
HTML_ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"),
                 ("&amp;", "&"))


def hashtags_in_text(text: Column) -> Column:
    """Every hashtag occurrence in ``text``, case kept; null text gives []."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(HASHTAG_PATTERN), 0),
                      F.array().cast("array<string>"))


def normalised_tags(tags: Column) -> Column:
    """Lower-cased tag names of one record, each once; null gives [] and null
    elements are no tags."""
    present = F.filter(F.coalesce(tags, F.array().cast("array<string>")),
                       lambda t: t.isNotNull())
    return F.array_distinct(F.transform(present, lambda t: F.lower(t)))


def tokens_sql(column: str) -> str:
    """SQL of :func:`tokens` over column ``column`` (for ``SQLTransformer``)."""
    low = f"lower(`{column}`)"
    trimmed = f"regexp_replace({low}, '\\\\s+\\\\z', '')"
    return (f"CASE WHEN `{column}` IS NULL THEN CAST(NULL AS ARRAY<STRING>) "
            f"WHEN {low} <> '' AND {trimmed} = '' THEN CAST(array() AS ARRAY<STRING>) "
            f"ELSE split({trimmed}, '\\\\s', -1) END")


def tokens(column: str) -> Column:
    """Lower-case a text column and split it at every single white-space
    character (space, tab, line feed, carriage return, form feed, vertical tab).

    Trailing empty tokens are dropped, leading and inner ones kept; text made
    only of white space gives an empty list and null gives null. This is the
    tokenizer of the sentiment model, written with built-in expressions.
    """
    return F.expr(tokens_sql(column))


def with_term_counts(df: DataFrame, words: Column, out: str = "term_counts") -> DataFrame:
    """Add ``out``: each distinct token of ``words`` once with its count, as
    ``array<struct<term, tf>>`` (null for null words).

    The tokens are sorted inside the row and counted as runs of equal
    neighbours, so no shuffle and no per-token copy of the row is needed.
    The sorted tokens and the run starts are each computed in their own
    pinned projection: a lambda re-evaluates any expression it refers to for
    every element, so it must refer to computed columns only.
    """
    sorted_ = df.select("*", computed_once(F.array_sort(words)).alias("_sorted"))
    n = F.size("_sorted")
    starts = F.filter(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: (i <= n) & ((i == 1) | (F.try_element_at("_sorted", i)
                                          != F.try_element_at("_sorted", i - 1))))
    with_starts = sorted_.select("*", computed_once(starts).alias("_starts"))
    runs = F.transform(
        "_starts",
        lambda p, j: F.struct(
            F.try_element_at("_sorted", p).alias("term"),
            (F.coalesce(F.try_element_at("_starts", j + 2), F.size("_sorted") + 1) - p)
            .cast("long").alias("tf")))
    return with_starts.select(*df.columns, F.when(F.col("_sorted").isNotNull(), runs).alias(out))


def scored_text(html: Column) -> Column:
    """Post HTML as plain text: each ``<...>`` span becomes a space and the
    entities ``&amp; &lt; &gt; &quot; &#39;`` are decoded."""
    out = F.regexp_replace(html, r"<[^>]*>", " ")
    for entity, char in HTML_ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out
