"""Column expressions for decoding, cleaning and tokenising texts.

Everything here returns a ``Column`` made of Spark built-ins, so it runs inside
the JVM (most of it under whole-stage code generation) and can be used in any
``select``.  Token streams are built per document as arrays: a document is one
row, so tokenising needs no shuffle and no sort.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line break: CRLF, CR or LF, each one break.
NEWLINE = r"\r\n|\r|\n"
# The line breaks other than a single LF.
CARRIAGE_RETURN = r"\r\n?"
# A run of whitespace as Python's str.split() sees it (Unicode White_Space plus
# the separators U+001C..U+001F); line breaks are handled before this applies.
SPACE_RUN = r"(?U)[\s\x1c-\x1f]+"
# Runs of characters deleted from the word stream: all but a-z, space, hyphen, apostrophe.
# Listed characters are looked up in a table, which takes less time than comparing with a range.
WORD_DELETE = r"[^abcdefghijklmnopqrstuvwxyz '-]+"
# Runs of characters deleted from the punctuated stream: ASCII digits and double quotes.
PUNCT_DELETE = r'[0123456789"]+'
# The only whitespace that a line cleaned for the word stream can need collapsed.
PLAIN_SPACES = "  +"
# The dash that is turned into a space before deletion.
DASH = "--"
# A token ends a sentence when its last character is one of these.
SENTENCE_END = (".", "?", "!")
BYTE_ORDER_MARK = "﻿"

# Default stop list: 73 English articles and prepositions.  "and" is not in it.
STOP_WORDS = (
    "a an the aboard about above across after against along amid among anti around as at before behind "
    "below beneath beside besides between beyond but by concerning considering despite down during except "
    "excepting excluding following for from in inside into like minus near of off on onto opposite outside "
    "over past per plus regarding round save since than through to toward towards under underneath unlike "
    "until up upon versus via with within without"
).split()

# Words that can never be the most common word (MCW).
MCW_EXCLUDED = ("and", "the")


def decode_text(content: Column) -> Column:
    """Raw bytes to text: UTF-8, invalid bytes as U+FFFD, one leading BOM dropped."""
    text = F.make_valid_utf8(content.cast("string"))
    return F.regexp_replace(text, "^" + BYTE_ORDER_MARK, "")


def percent_decode(value: Column) -> Column:
    """Percent-decodes a path; '+' stays a literal plus sign."""
    protected = F.replace(value, F.lit("+"), F.lit("%2B"))
    return F.coalesce(F.try_url_decode(protected), value)


def last_segment(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(path, r"[^/]*$", 0)


def prefix_before(value: Column, sep: str) -> Column:
    """The part of ``value`` before the first ``sep``, or null when absent."""
    return F.when(F.instr(value, sep) > 0, F.substring_index(value, sep, 1))


def suffix_after(value: Column, sep: str) -> Column:
    """The part of ``value`` after the first ``sep``, or null when absent."""
    pos = F.instr(value, sep)
    return F.when(pos > 0, value.substr(pos + F.lit(len(sep)), F.length(value)))


def lines_of(text: Column) -> Column:
    """All lines of a text, split at CRLF, CR or LF."""
    return F.split(text, NEWLINE, -1)


def fold(line: Column) -> Column:
    """Lower-cases and turns each '--' into a space, scanning left to right."""
    return F.replace(F.lower(line), F.lit(DASH), F.lit(" "))


def clean_word_line(line: Column) -> Column:
    """A raw line cleaned for the word stream W."""
    return F.regexp_replace(fold(line), WORD_DELETE, "")


def clean_punctuated_line(line: Column) -> Column:
    """A raw line cleaned for the punctuated stream P."""
    return F.regexp_replace(fold(line), PUNCT_DELETE, "")


def split_tokens(cleaned: Column, spaces: str = SPACE_RUN) -> Column:
    """Collapses whitespace runs, trims and splits on the space.

    A line that cleans to nothing gives one empty token, as str.split(' ') does.
    """
    return F.split(F.trim(F.regexp_replace(cleaned, spaces, " ")), " ", -1)


def _token_array(text: Column, deleted: str, spaces: str) -> Column:
    """The tokens of all non-empty lines.

    The text is folded as a whole, not line by line, and its lines are split at
    a single character: both take far less time.
    """
    lines = F.split(F.regexp_replace(fold(text), CARRIAGE_RETURN, "\n"), "\n", -1)
    kept = F.array_remove(lines, "")
    return F.flatten(F.transform(kept, lambda line: split_tokens(F.regexp_replace(line, deleted, ""), spaces)))


def word_token_array(text: Column) -> Column:
    """Stream W of a document as an array of tokens in text order."""
    return _token_array(text, WORD_DELETE, PLAIN_SPACES)


def punctuated_token_array(text: Column) -> Column:
    """Stream P of a document as an array of tokens in text order."""
    return _token_array(text, PUNCT_DELETE, SPACE_RUN)


def positions_where(tokens: Column, predicate) -> Column:
    """0-based positions of the array elements that satisfy ``predicate``."""
    indexed = F.transform(tokens, lambda t, i: F.when(predicate(t), i))
    return F.filter(indexed, lambda i: i.isNotNull())


def consecutive_gaps(positions: Column) -> Column:
    """Differences between consecutive positions; k positions give k - 1 gaps.

    Written with ``zip_with`` over two shifted slices: no lambda refers to the
    array itself, which would re-evaluate it for every element.
    """
    n = F.greatest(F.size(positions) - 1, F.lit(0))
    return F.zip_with(F.slice(positions, 2, n), F.slice(positions, 1, n), lambda later, earlier: later - earlier)


def sentence_ends(tokens: Column) -> Column:
    """Positions of the tokens that end a sentence, the last token always included."""
    marked = positions_where(tokens, lambda t: reduce(or_, map(t.endswith, SENTENCE_END)))
    last = F.array(F.size(tokens) - 1)
    return F.when(F.size(tokens) > 0, F.array_distinct(F.concat(marked, last))).otherwise(marked)


def previous_ends(ends: Column) -> Column:
    """For each sentence end, the end before it (-1 for the first sentence)."""
    return F.slice(F.concat(F.array(F.lit(-1)), ends), 1, F.size(ends))


def lengths_up_to(ends: Column) -> Column:
    """Lengths of the spans that end at each of ``ends``, the first starting at position 0."""
    return F.zip_with(ends, previous_ends(ends), lambda e, prev: (e - prev).cast("long"))


def array_mean(values: Column) -> Column:
    """Mean of a numeric array as a double; null when empty."""
    total = F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)
    return F.when(F.size(values) > 0, total / F.size(values))

