"""Word forms for lemmatisation: irregular forms and suffix rules.

A suffix rule proposes a candidate base form; the lemmatiser keeps the first
candidate, in rule order, that is itself a word of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Irregular inflected forms and their lemmas (verbs, plurals, comparatives).
IRREGULAR = {
    "am": "be", "is": "be", "are": "be", "was": "be", "were": "be", "been": "be", "being": "be",
    "has": "have", "had": "have", "having": "have", "does": "do", "did": "do", "done": "do",
    "went": "go", "gone": "go", "goes": "go", "made": "make", "paid": "pay", "said": "say",
    "sent": "send", "got": "get", "gotten": "get", "took": "take", "taken": "take",
    "gave": "give", "given": "give", "saw": "see", "seen": "see", "knew": "know",
    "known": "know", "lost": "lose", "stole": "steal", "stolen": "steal", "bought": "buy",
    "left": "leave", "found": "find", "told": "tell", "thought": "think", "came": "come",
    "kept": "keep", "held": "hold", "spent": "spend", "felt": "feel", "meant": "mean",
    "brought": "bring", "began": "begin", "begun": "begin", "wrote": "write",
    "written": "write", "ran": "run", "children": "child", "men": "man", "women": "woman",
    "people": "person", "feet": "foot", "teeth": "tooth", "better": "good", "best": "good",
    "worse": "bad", "worst": "bad", "fees": "fee",
}

# Suffix rules in priority order: (suffix, characters removed, text appended).
SUFFIX_RULES = [
    ("ies", 3, "y"), ("sses", 2, ""), ("ches", 2, ""), ("shes", 2, ""), ("xes", 2, ""),
    ("s", 1, ""), ("ied", 3, "y"), ("ed", 2, ""), ("ed", 1, ""), ("ing", 3, ""), ("ing", 3, "e"),
]
# Suffixes after which a doubled final consonant is undone (stopped -> stop).
DOUBLED = ["ed", "ing"]


def irregular_lemma(word: Column) -> Column:
    """The lemma of an irregular form, else NULL."""
    pairs = [F.lit(x) for kv in IRREGULAR.items() for x in kv]
    return F.element_at(F.create_map(*pairs), word)


def candidates(word: Column) -> Column:
    """array<struct<priority, lemma>> of rule candidates for ``word``, NULLs removed."""
    out = []
    for i, (suffix, cut, add) in enumerate(SUFFIX_RULES):
        keep = F.length(word) - cut
        cand = F.when(word.endswith(suffix) & (keep >= 2),
                      F.concat(F.substring(word, 1, keep), F.lit(add)))
        out.append(F.struct(F.lit(i).alias("priority"), cand.alias("lemma")))
    for j, suffix in enumerate(DOUBLED):
        keep = F.length(word) - len(suffix)
        stem = F.substring(word, 1, keep)
        doubled = (keep >= 3) & (F.substring(stem, -1, 1) == F.substring(stem, -2, 1)) \
            & ~F.substring(stem, -1, 1).isin("s", "l", "z")
        cand = F.when(word.endswith(suffix) & doubled, F.substring(word, 1, keep - 1))
        out.append(F.struct(F.lit(len(SUFFIX_RULES) + j).alias("priority"), cand.alias("lemma")))
    return F.filter(F.array(*out), lambda x: x["lemma"].isNotNull())
