"""Column expressions for parsing quoted text in messages.

A line's quote level is its number of leading ``>`` markers; level 0 is the author's own text. An attribution line
such as "Kim wrote:" directly before a quotation counts as neither original nor quoted text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ATTRIBUTION = r"(?md)^[^\n]{0,200}\b(?:wrote|writes|said):[ \t]*\n(?=\s*+>)"
_QUOTED_LINE = r"(?md)^[ \t]*+>[^\n]*+\n?"
_QUOTE_MARKS = r"^[ \t>]*+"
_SENTENCE_END = r"[.!?]\s"
_NOT_A_WORD = r"[^\p{L}\p{N}]++"


def strip_attributions(text: Column) -> Column:
    """Normalise CRLF line endings to LF and remove attribution lines. Null becomes an empty string."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\r\n"), F.lit("\n"))
    return F.when(
        text.contains(">"), F.regexp_replace(text, _ATTRIBUTION, "")
    ).otherwise(text)


def strip_quoted_lines(text: Column) -> Column:
    """Remove quoted lines and trim leading and trailing whitespace."""
    return F.btrim(F.regexp_replace(text, _QUOTED_LINE, ""), F.lit(" \t\n"))


def parse_quote_lines(text: Column) -> Column:
    """Parse text into an array of (``level``, ``content``) structs, one per line."""

    def parse_line(line: Column) -> Column:
        level = F.regexp_count(F.regexp_extract(line, _QUOTE_MARKS, 0), F.lit(">"))
        return F.struct(
            level.alias("level"),
            F.regexp_replace(line, _QUOTE_MARKS, "").alias("content"),
        )

    return F.transform(F.split(text, "\n"), parse_line)


def group_into_passages(lines: Column) -> Column:
    """Merge consecutive non-blank lines with the same quote level into (``level``, ``passage``) structs."""

    def encode_line(line: Column, index: Column) -> Column:
        prev_line = F.get(lines, index - 1)
        is_continuation = (prev_line["level"] == line["level"]) & (
            prev_line["content"] != ""
        )
        paragraph_prefix = F.concat(F.lit("\n"), line["level"].cast("string"))
        return F.concat(
            F.when(is_continuation, "").otherwise(paragraph_prefix),
            F.lit(" "),
            line["content"],
        )

    def parse_paragraph(paragraph: Column) -> Column:
        level = F.substring_index(paragraph, " ", 1).cast("int")
        return F.struct(
            level.alias("level"),
            F.substr(paragraph, F.instr(paragraph, " ") + 1).alias("passage"),
        )

    return F.transform(
        F.split(
            F.substr(F.array_join(F.transform(lines, encode_line), ""), F.lit(2)), "\n"
        ),
        parse_paragraph,
    )


def split_sentences(passage: Column) -> Column:
    """Split a passage into sentences so that partial quotations still match."""
    return F.split(passage, _SENTENCE_END)


def normalise_sentence(sentence: Column) -> Column:
    """Lower-case and trim a sentence, collapsing punctuation and whitespace into single spaces."""
    return F.trim(F.regexp_replace(F.lower(sentence), _NOT_A_WORD, " "))
