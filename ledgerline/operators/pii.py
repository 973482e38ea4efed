"""Masking of personal data in free text before it reaches a model.

Cards, emails and phone numbers are found by ordered regular expressions,
each counted before it is replaced. Names come from the customer table and
are found by a join, not a regular expression, so the list can be as large as
the customer base. Every name is looked up by the one of its words that is
rarest in the texts: a name with a word that no text holds is out at once, and
one like "Will Ferraro" isn't tried wherever a text says "will". Where that word
stands, the text is compared with the whole name; matches are replaced
leftmost-longest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ordered masking rules: kind, pattern, placeholder.
CARD_PATTERN = r"(?<!\d)\d{13,19}(?!\d)"
EMAIL_PATTERN = r"[\p{L}\p{N}._%+\-]+@[\p{L}\p{N}.\-]+\.\p{L}{2,}"
PHONE_PATTERN = r"(?<!\d)(?<!\d[\-. ()])\d(?:[\-. ()]?\d){9,11}(?![\-. ()]?\d)"
PATTERN_RULES = [
    ("card", CARD_PATTERN, "[CARD]"),
    ("email", EMAIL_PATTERN, "[EMAIL]"),
    ("phone", PHONE_PATTERN, "[PHONE]"),
]
NAME_PLACEHOLDER = "[NAME]"

# Word characters for whole-word name matching.
_WORD = r"[\p{L}\p{N}_]"
_BOUNDARY = rf"(?<={_WORD})(?!{_WORD})|(?<!{_WORD})(?={_WORD})"


def mask_patterns(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Apply the pattern rules in order, adding ``out_col`` and an ``n_<kind>`` count per rule."""
    current = F.col(text_col)
    counts = {}
    for kind, pattern, placeholder in PATTERN_RULES:
        counts[f"n_{kind}"] = F.coalesce(F.regexp_count(current, F.lit(pattern)), F.lit(0)).cast("int")
        current = F.regexp_replace(current, pattern, placeholder)
    return df.withColumns({**counts, out_col: current})


def _words(text: Column) -> Column:
    """The words of ``text`` and where they start, 1-based."""
    pieces = F.split(text, _BOUNDARY)
    placed = F.aggregate(
        pieces, F.struct(F.array().cast("array<struct<word:string,at:int>>").alias("all"), F.lit(1).alias("at")),
        lambda acc, piece: F.struct(
            F.when(piece.rlike(f"^{_WORD}"), F.array_append(acc["all"], F.struct(piece.alias("word"), acc["at"].alias("at"))))
            .otherwise(acc["all"]).alias("all"), (acc["at"] + F.length(piece)).alias("at")))
    return placed["all"]


def name_candidates(df: DataFrame, key_cols: list[str], text_col: str, names: DataFrame,
                    name_col: str = "full_name") -> DataFrame:
    """(key..., start, name) wherever a text holds the rarest word of a known name, at the place the name needs."""
    words = df.select(*key_cols, F.inline(_words(F.col(text_col))))
    known = names.select(F.col(name_col).alias("name")).filter("name IS NOT NULL").distinct()
    frequency = words.groupBy("word").agg(F.count("*").alias("n"))
    rarest = (known.select("name", F.inline(_words(F.col("name")))).join(frequency, "word", "left")
              .groupBy("name").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "word")).alias("rarest"))
              .filter("rarest.n > 0").select("name", "rarest.word", F.col("rarest.at").alias("offset")))
    return words.join(rarest, "word").select(*key_cols, (F.col("at") - F.col("offset") + 1).alias("start"), "name")


def _is_whole(text: Column, found: Column) -> Column:
    """Whether the candidate's name stands at its start in ``text``, not inside longer words."""
    start, stop = found["start"], found["start"] + F.length(found["name"])
    inside = (start > 1) & text.substr(start - 1, F.lit(1)).rlike(_WORD) | text.substr(stop, F.lit(1)).rlike(_WORD)
    return (start >= 1) & (text.substr(start, F.length(found["name"])) == found["name"]) & ~inside


def _replace_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace non-overlapping spans, leftmost first and longest at a tie of start."""
    ordered = F.array_sort(spans, lambda a, b: F.when(a["start"] < b["start"], -1)
                           .when(a["start"] > b["start"], 1)
                           .when(a["stop"] > b["stop"], -1)
                           .when(a["stop"] < b["stop"], 1).otherwise(0))
    kept = F.aggregate(
        ordered, F.struct(F.array().cast("array<struct<start:int,stop:int>>").alias("k"),
                          F.lit(0).alias("end")),
        lambda acc, s: F.when(s["start"] >= acc["end"],
                              F.struct(F.array_append(acc["k"], s).alias("k"), s["stop"].alias("end")))
        .otherwise(acc))["k"]
    built = F.aggregate(
        kept, F.struct(F.lit("").alias("out"), F.lit(1).alias("pos")),
        lambda acc, s: F.struct(
            F.concat(acc["out"], F.substring(text, acc["pos"], 1_000_000_000).substr(
                F.lit(1), s["start"] - acc["pos"]), F.lit(placeholder)).alias("out"),
            s["stop"].alias("pos")))
    rebuilt = F.concat(built["out"], text.substr(built["pos"], F.length(text) + 1))
    return F.struct(rebuilt.alias("text"), F.size(kept).alias("n"))


def mask_names(df: DataFrame, key_cols: list[str], text_col: str, names: DataFrame,
               out_col: str, count_col: str = "n_name") -> DataFrame:
    """Replace whole-word known names in ``text_col`` with a placeholder and count them."""
    found = name_candidates(df, key_cols, text_col, names).groupBy(*key_cols).agg(
        F.collect_set(F.struct("start", "name")).alias("__found"))
    joined = df.join(found, key_cols, "left").withColumn("__spans", F.transform(
        F.filter("__found", lambda one: _is_whole(F.col(text_col), one)),
        lambda one: F.struct(one["start"].alias("start"), (one["start"] + F.length(one["name"])).alias("stop"))))
    res = _replace_spans(F.col(text_col),
                         F.coalesce(F.col("__spans"),
                                    F.array().cast("array<struct<start:int,stop:int>>")),
                         NAME_PLACEHOLDER)
    return (joined.withColumn("__res", res)
            .withColumn(out_col, F.when(F.col(text_col).isNotNull(), F.col("__res.text")))
            .withColumn(count_col, F.col("__res.n").cast("int"))
            .drop("__found", "__spans", "__res"))


def mask_pii(df: DataFrame, key_cols: list[str], text_col: str, names: DataFrame,
             out_col: str = "masked_text") -> DataFrame:
    """Mask cards, emails, phones, then known names; adds ``out_col`` and per-kind counts."""
    staged = mask_patterns(df, text_col, "__masked")
    masked = mask_names(staged, key_cols, "__masked", names, out_col)
    return masked.drop("__masked")
