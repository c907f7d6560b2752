"""Column expressions for friend ids: token parsing and the text order of pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of every friend-id token.
TOKEN_TRIM_CHARS = " \t\r"

# A friend id is one to nineteen decimal digits (leading zeros allowed)
# whose value also fits a signed 64-bit integer.
ID_TOKEN_PATTERN = r"^[0-9]{1,19}\z"


# A whole friends text whose every comma-separated token is empty or one to
# nineteen digits, padded only by spaces, tabs and carriage returns.
# Possessive quantifiers keep the match linear in the text length.
VALID_TEXT_PATTERN = r"^[ \t\r]*+(?:[0-9]{1,19}+[ \t\r]*+)?(?:,[ \t\r]*+(?:[0-9]{1,19}+[ \t\r]*+)?)*+\z"

# A nineteen-digit token, the only length that can overflow a 64-bit id.
LONG_TOKEN_PATTERN = r"(?:^|[^0-9])[0-9]{19}(?![0-9])"


def is_valid_friend_text(text: Column) -> Column:
    """True when every token of a friends text is empty or a valid id; NULL text is valid."""
    overflows = F.exists(friend_tokens(text), lambda t: t.try_cast("bigint").isNull())
    return (text.isNull()
            | (text.rlike(VALID_TEXT_PATTERN)
               & F.when(text.rlike(LONG_TOKEN_PATTERN), ~overflows).otherwise(F.lit(True))))


def friend_tokens(text: Column) -> Column:
    """Trimmed, non-empty comma-separated tokens of a friends text; [] for NULL."""
    parts = F.split(F.coalesce(text, F.lit("")), ",")
    trimmed = F.transform(parts, lambda t: F.btrim(t, F.lit(TOKEN_TRIM_CHARS)))
    return F.filter(trimmed, lambda t: t != F.lit(""))


def is_id_token(token: Column) -> Column:
    """True when a trimmed token is a valid 64-bit friend id."""
    return token.rlike(ID_TOKEN_PATTERN) & token.try_cast("bigint").isNotNull()


def first_bad_token(tokens: Column) -> Column:
    """The leftmost token that is not a valid id, or NULL when all are valid."""
    return F.get(F.filter(tokens, lambda t: ~is_id_token(t)), 0)


def token_ids(tokens: Column) -> Column:
    """The tokens as 64-bit ids; only meaningful when every token is valid."""
    return F.transform(tokens, lambda t: t.try_cast("bigint"))


def text_first(u: Column, v: Column) -> Column:
    """Of two ids, the one whose decimal text sorts first (2 and 10 give 10)."""
    return F.when(u.cast("string") <= v.cast("string"), u).otherwise(v)


def text_second(u: Column, v: Column) -> Column:
    """Of two ids, the one whose decimal text sorts last (2 and 10 give 2)."""
    return F.when(u.cast("string") <= v.cast("string"), v).otherwise(u)
