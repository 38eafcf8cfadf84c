"""Column expressions for post text: hashtags, sentences, tokens and polarity.

All of them are built-in Spark functions (regular expressions, higher-order
array functions), so they run inside whole-stage code generation with no
Python in the hot path, in batch and streaming queries alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A hashtag is '#' and a maximal run of letters, digits or underscores.
HASHTAG_PATTERN = r"#[\p{L}\p{N}_]+"
# The same for counting tags of all scripts: combining marks belong to the letters
# that they follow, and only decimal digits count.
ANY_SCRIPT_HASHTAG_PATTERN = r"#[\p{L}\p{M}\p{Nd}_]+"
# A sentence is a maximal run of characters other than . ! ? and line breaks,
# with the end punctuation that follows it.
SENTENCE_PATTERN = r"[^.!?\n]+[.!?]*"
# Tokens are runs of lower-case ASCII letters and apostrophes.
TOKEN_PATTERN = r"[a-z']+"
# Leading or trailing white space (Unicode white space included).
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"
# Words that flip the score of the next token; so does any token ending in n't.
NEGATORS = ("not", "no", "never")
NEGATION_SUFFIX = "n't"
# Scores weigh -0.5 after a negator; labels need a polarity beyond +-0.35.
NEGATION_WEIGHT = -0.5
LABEL_THRESHOLD = 0.35


def hashtags(text: Column, pattern: str = HASHTAG_PATTERN) -> Column:
    """Lower-cased hashtag tokens of a text, in order (null for null text)."""
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)


def sentences(text: Column) -> Column:
    """Sentences of a text, trimmed of white space, empty ones removed."""
    pieces = F.regexp_extract_all(text, F.lit(SENTENCE_PATTERN), 0)
    trimmed = F.transform(pieces, lambda s: F.regexp_replace(s, EDGE_SPACE_PATTERN, ""))
    return F.filter(trimmed, lambda s: s != "")


def tokens(sentence: Column) -> Column:
    """Word tokens of a sentence, lower-cased."""
    return F.regexp_extract_all(F.lower(sentence), F.lit(TOKEN_PATTERN), 0)


def negated_flags(toks: Column) -> Column:
    """For each token, whether the token before it is a negator."""

    def flag(_: Column, i: Column) -> Column:
        prev = F.get(toks, i - 1)
        return (i > 0) & (prev.isin(*NEGATORS) | prev.endswith(NEGATION_SUFFIX))

    return F.transform(toks, flag)


def polarity_from_sums(doubled_sum: Column, n_found: Column) -> Column:
    """Mean score of found tokens divided by 100; 0 when no token was found."""
    return F.when(n_found > 0, doubled_sum / (F.lit(200.0) * n_found)).otherwise(F.lit(0.0))


def label_from_sums(doubled_sum: Column, n_found: Column, threshold: float = LABEL_THRESHOLD) -> Column:
    """positive above +threshold, negative below -threshold, else neutral.

    polarity > t is doubled_sum / (200 n) > t, i.e. doubled_sum > 200 t n; when
    200 t is whole (0.35 gives 70) the test is exact integer arithmetic.
    """
    scaled = threshold * 200
    factor = F.lit(int(round(scaled))) if abs(scaled - round(scaled)) < 1e-12 else F.lit(scaled)
    bound = factor * n_found
    return (
        F.when((n_found > 0) & (doubled_sum > bound), F.lit("positive"))
        .when((n_found > 0) & (doubled_sum < -bound), F.lit("negative"))
        .otherwise(F.lit("neutral"))
    )
