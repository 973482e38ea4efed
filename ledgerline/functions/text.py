"""Text expressions: tokens, cleaning, routing keywords and message boilerplate.

Patterns use ``\\p{L}`` and ``\\p{N}`` so letters and digits of every script
count, which Java's plain ``\\w`` would not do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.cleaning import strip_space

# A token: a maximal run of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Substrings that send a support message to transaction lookup instead of FAQ search.
ROUTE_KEYWORDS = ["transaction", "balance", "payment"]

# Lines of quoted replies: any of these substrings, or one of these line starts.
QUOTE_MARKERS = ["writes in", "writes:", "wrote:", "says:", "said:"]
QUOTE_STARTS = ["In article", "Quoted from", "|", ">"]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def tokens(text) -> Column:
    """Lower-cased tokens of two or more letters, digits or underscores, in order."""
    return F.regexp_extract_all(F.lower(_c(text)), F.lit(f"({TOKEN_PATTERN})"), 1)


def whitespace_tokens(text) -> Column:
    """Tokens split on runs of white space, case and punctuation kept; no empty tokens."""
    return F.filter(F.split(_c(text), r"\s+"), lambda t: t != "")


def clean_text(text) -> Column:
    """Lower-case; every run of characters other than letters and digits becomes one space; trimmed."""
    return F.trim(F.regexp_replace(F.lower(_c(text)), r"[^\p{L}\p{N}]+", " "))


def keyword_route(text) -> Column:
    """'transactions' when the lower-cased text contains a routing keyword, else 'faq'."""
    low = F.lower(_c(text))
    hit = None
    for word in ROUTE_KEYWORDS:
        cond = low.contains(word)
        hit = cond if hit is None else hit | cond
    return F.when(hit, F.lit("transactions")).otherwise(F.lit("faq"))


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def strip_header(text) -> Column:
    """Keep the text after the first blank line; text without one becomes empty."""
    t = _c(text)
    at = F.instr(t, "\n\n")
    return F.when(at > 0, t.substr(at + 2, F.length(t))).otherwise(F.lit(""))


def strip_footer(text) -> Column:
    """Drop a signature block: lines from the last separator line (only dashes) onwards.

    The text is stripped and split into lines; the separator is the last line that
    is empty once white space and then dashes are removed from both ends. When it
    is the first line, or there is none, the text is returned unchanged.
    """
    t = _c(text)
    lines = _lines(strip_space(t))
    idx = F.sequence(F.lit(1), F.size(lines))
    seps = F.filter(idx, lambda i: F.regexp_replace(
        strip_space(F.element_at(lines, i)), r"^-+|-+$", "") == "")
    last = F.array_max(seps)
    return F.when(last > 1, F.array_join(F.slice(lines, 1, last - 1), "\n")).otherwise(t)


def strip_quotes(text) -> Column:
    """Drop quoted-reply lines and rejoin the rest with newlines."""
    def quoted(line):
        cond = None
        for m in QUOTE_MARKERS:
            c = line.contains(m)
            cond = c if cond is None else cond | c
        for s in QUOTE_STARTS:
            cond = cond | line.startswith(s)
        return cond
    return F.array_join(F.filter(_lines(_c(text)), lambda line: ~quoted(line)), "\n")


def strip_boilerplate(text) -> Column:
    """Remove the header block, then the signature, then quoted lines."""
    return strip_quotes(strip_footer(strip_header(text)))
