"""Review text: tokenizing, stop-word removal and keyword flags, all as native Spark expressions.

Tokens follow the classic ML tokenizer: the text is lowercased and split at every single
whitespace character, so leading and repeated separators give empty tokens while trailing
whitespace gives none. Doing this with ``split``/``filter`` keeps the work inside whole-stage
codegen instead of a per-row transformer.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The six characters a tokenizer split treats as whitespace: space, tab, LF, VT, FF, CR.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"

# Spark ML's default English stop words (StopWordsRemover.loadDefaultStopWords("english")), in its order.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will",
    "just", "don", "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll",
    "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's",
    "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't",
    "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't",
    "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could",
    "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's", "where's",
    "who's", "why's", "would",
)

# Words whose presence marks a review as positive.
DEFAULT_KEYWORDS = ("good", "funny")


def tokens_expr(text: Column) -> Column:
    """Lowercase ``text`` and split it at each whitespace character.

    NULL stays NULL, ``''`` gives ``['']`` and text of only whitespace gives ``[]``.
    """
    lowered = F.lower(text)
    stripped = F.regexp_replace(lowered, WHITESPACE_CLASS + "+\\z", "")
    return (
        F.when(text.isNull(), F.lit(None))
        .when((F.length(stripped) == 0) & (F.length(text) > 0), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, WHITESPACE_CLASS, -1))
    )


def stop_words_filter_expr(tokens: Column, stop_words: Iterable[str] = ENGLISH_STOP_WORDS) -> Column:
    """Drop stop words (compared case-insensitively), keeping order, repeats and empty tokens."""
    stops = [w.lower() for w in stop_words]
    return F.filter(tokens, lambda t: ~F.lower(t).isin(stops))


def tokenize_text(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add column ``out`` with the tokens of text column ``col``."""
    return df.withColumn(out, tokens_expr(F.col(col)))


def remove_stop_words(df: DataFrame, col: str, out: str, stop_words: Iterable[str] | None = None) -> DataFrame:
    """Add column ``out`` with the tokens of ``col`` minus the stop words."""
    words = ENGLISH_STOP_WORDS if stop_words is None else tuple(stop_words)
    return df.withColumn(out, stop_words_filter_expr(F.col(col), words))


def keyword_flag_expr(tokens: Column, keywords: Iterable[str] = DEFAULT_KEYWORDS) -> Column:
    """True when some token equals some keyword exactly; NULL tokens give NULL."""
    return F.arrays_overlap(tokens, F.array(*[F.lit(k) for k in keywords]))


def flag_keywords(df: DataFrame, col: str, out: str = "flag", keywords: Iterable[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Add boolean column ``out``: does the token array ``col`` contain any keyword?"""
    return df.withColumn(out, keyword_flag_expr(F.col(col), keywords))


def surviving_keywords(keywords: Iterable[str], stop_words: Iterable[str] = ENGLISH_STOP_WORDS) -> tuple[str, ...]:
    """Keywords that stop-word removal would keep.

    A token equal to a keyword is removed only when the keyword itself is a stop word, so testing
    the raw tokens against the surviving keywords gives the same flag as testing the filtered
    words, without filtering every row.
    """
    stops = {w.lower() for w in stop_words}
    return tuple(k for k in keywords if k.lower() not in stops)


def keyword_match_expr(text: Column, keywords: Iterable[str]) -> Column:
    """True when some whitespace-delimited token of lower(``text``) equals a keyword.

    A token equals a keyword exactly when the keyword occurs in the lowercased text with a
    whitespace character or the text boundary on each side, so one regular-expression scan gives
    the same answer as splitting the text into an array and comparing every token.
    """
    alternatives = "|".join("\\Q" + k + "\\E" for k in keywords)
    pattern = "(?:^|" + WHITESPACE_CLASS + ")(?:" + alternatives + ")(?:" + WHITESPACE_CLASS + "|\\z)"
    return F.lower(text).rlike(pattern)


def positive_label_expr(text: Column, keywords: Iterable[str] = DEFAULT_KEYWORDS,
                        stop_words: Iterable[str] = ENGLISH_STOP_WORDS) -> Column:
    """1 when a non-stop-word token of ``text`` equals a keyword, else 0 (NULL text gives 0)."""
    kept = surviving_keywords(keywords, stop_words)
    if not kept:
        return F.lit(0)
    return F.when(keyword_match_expr(text, kept), F.lit(1)).otherwise(F.lit(0))
