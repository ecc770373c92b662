"""Text expressions: ticker mentions, item text and usernames.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word: a maximal run of Unicode letters, Unicode numbers and '_'.  Whole
#: runs are matched, because a look-behind would see only half of a character
#: beyond the basic plane.
WORD_PATTERN = r"[\p{L}\p{N}_]+"

#: A candidate ticker: a word made only of one to five ASCII capitals.
TICKER_PATTERN = r"^[A-Z]{1,5}\z"

#: Characters Python's ``str.split()`` treats as white space (Unicode
#: White_Space plus the four ASCII information separators 0x1C-0x1F).
WHITESPACE_CLASS = (
    r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

#: The 32 ASCII punctuation characters: !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
PUNCTUATION_CLASS = r"[\x{21}-\x{2f}\x{3a}-\x{40}\x{5b}-\x{60}\x{7b}-\x{7e}]"


def extract_tickers(text: Column) -> Column:
    """Distinct candidate ticker symbols mentioned in ``text`` (NULL gives [])."""
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)
    return F.array_distinct(F.filter(words, lambda word: word.rlike(TICKER_PATTERN)))


def post_text(title: Column, selftext: Column) -> Column:
    """Title, one space, body; each NULL read as '' (so neither gives ' ')."""
    return F.concat(F.coalesce(title, F.lit("")), F.lit(" "), F.coalesce(selftext, F.lit("")))


def comment_text(body: Column) -> Column:
    return F.coalesce(body, F.lit(""))


def author_username(author: Column) -> Column:
    """'u_' plus the author name; a NULL or empty author is 'u_deleted'.

    A user really named 'deleted' therefore shares the deleted bucket.
    """
    return F.concat(F.lit("u_"), F.coalesce(F.nullif(author, F.lit("")), F.lit("deleted")))


def dimension_id(natural_key: Column) -> Column:
    """Opaque, stable id of a dimension row: equal keys give equal ids on
    every run and every executor, with no coordination."""
    return F.md5(F.encode(natural_key, "UTF-8"))
