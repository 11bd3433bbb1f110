"""Regular-expression predicates in the matching modes users ask for.

All patterns are Java regular expressions evaluated by Spark's ``rlike`` (a search:
the pattern may match anywhere). Anchored modes wrap the user's pattern in a
non-capturing group, so an alternation such as ``Ka|Lo`` is anchored as a whole.
A NULL subject never matches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters and digits of any script and the underscore; combining marks end a word.
WORD_CHARACTER = r"[\p{L}\p{Nd}_]"
MATCH_MODES = ("search", "search_nocase", "prefix", "leading_word")


def regex_for(pattern: str, mode: str = "search") -> str:
    """The Java regex implementing ``mode`` for a user ``pattern``."""
    if mode == "search":
        return pattern
    if mode == "search_nocase":
        # (?i) with (?u): case-insensitive for every script, not only ASCII.
        return "(?iu)" + pattern
    if mode == "prefix":
        return "^(?:" + pattern + ")"
    if mode == "leading_word":
        # (?U): \w in the user's pattern follows letters and digits of any script.
        return f"(?U)^(?:{pattern})(?:(?<={WORD_CHARACTER})(?!{WORD_CHARACTER})|(?<!{WORD_CHARACTER})(?={WORD_CHARACTER}))"
    raise ValueError(f"unknown match mode {mode!r}; expected one of {MATCH_MODES}")


def matches(subject: Column | str, pattern: str, mode: str = "search") -> Column:
    """Boolean Column: does ``subject`` match ``pattern`` in ``mode``? NULL never matches."""
    subject = F.col(subject) if isinstance(subject, str) else subject
    return F.coalesce(subject.rlike(regex_for(pattern, mode)), F.lit(False))
