"""Text jobs against brute-force Python versions of the same rules, row by row."""

import os

import pandas as pd
import pytest
import regex

from ledgerline.operators import pii

WORD = r"[\p{L}\p{N}_]"
EMAIL = r"[\p{L}\p{N}._%+-]+@[\p{L}\p{N}.-]+\.\p{L}{2,}"


def replace_numbers(pattern, sizes, placeholder, text):
    """Replace the matches whose number of digits is in ``sizes``, and count them."""
    n = 0

    def replacement(found):
        nonlocal n
        if sum(c.isdigit() for c in found[0]) not in sizes:
            return found[0]
        n += 1
        return placeholder

    return regex.sub(pattern, replacement, text), n


def mask_reference(text, names):
    if text is None:
        return None, 0, 0, 0, 0
    text, n_card = replace_numbers("[0-9]+", range(13, 20), "[CARD]", text)
    text, n_email = regex.subn(EMAIL, "[EMAIL]", text)
    text, n_phone = replace_numbers("[0-9](?:[-. ()]?[0-9])*", range(10, 13), "[PHONE]", text)
    alternation = "|".join(regex.escape(n) for n in sorted(names, key=len, reverse=True))
    name_re = regex.compile(rf"(?<!{WORD})(?:{alternation})(?!{WORD})")
    text, n_name = name_re.subn("[NAME]", text)
    return text, n_card, n_email, n_phone, n_name


def test_mask_rules_on_made_up_text(spark):
    # Invented names, numbers and addresses, made up for this test.
    rows = [(1, "Ana Lee paid with 4111111111111111 and 41111111111111112222 today"),
            (2, "Mail ana.lee+x@bank.example or call 416-555-0199 or 123 416-555-0199"),
            (3, "Ana Leeds is not Ana Lee; Émile Roy wrote to émile@ex.example"),
            (4, None), (5, "")]
    df = spark.createDataFrame(rows, "id int, text string")
    names = spark.createDataFrame([("Ana Lee",), ("Émile Roy",), ("Ana",)], "full_name string")
    out = {r.id: r for r in pii.mask_pii(df, ["id"], "text", names).collect()}
    assert out[1].masked_text == "[NAME] paid with [CARD] and 41111111111111112222 today"
    assert out[2].masked_text == "Mail [EMAIL] or call [PHONE] or 123 416-555-0199"
    assert out[3].masked_text == "[NAME] Leeds is not [NAME]; [NAME] wrote to [EMAIL]"
    assert (out[3].n_name, out[3].n_email) == (3, 1)
    assert out[4].masked_text is None and out[5].masked_text == ""


def test_names_are_found_by_any_of_their_words(spark):
    # Invented names and sentences, made up for this test: common words in names, titles with dots, names in names.
    names = ["Will Ferraro", "May May", "Jo Will Ferraro", "Dr. Ann Poe Jr.", "O'Hara-Lee", "Nobody Here", "...", "", None, "Jo"]
    texts = ["will Will May may", "Will Ferraro will call Will Ferrarox", "May May May met Jo Will Ferraro", "xMay May May", "Jo",
             "Ask Dr. Ann Poe Jr. or O'Hara-Lee, not O'Hara-Leeds", "Ferraro", "May May " * 400, "", None]
    df = spark.createDataFrame(list(enumerate(texts)) + [(20, texts[1])], "id int, text string")
    out = {r.id: (r.masked_text, r.n_name) for r in pii.mask_pii(
        df, ["id"], "text", spark.createDataFrame([(name,) for name in names * 2], "full_name string")).collect()}
    known = {name for name in names if name and name != "..."}
    assert out == {i: mask_reference(text, known)[::4] for i, text in [*enumerate(texts), (20, texts[1])]}
    nobody = pii.mask_pii(df, ["id"], "text", spark.createDataFrame([], "full_name string")).collect()
    assert {r.id: r.masked_text for r in nobody} == dict(enumerate(texts)) | {20: texts[1]}


QUOTE_WORDS = ("writes in", "writes:", "wrote:", "says:", "said:")
QUOTE_STARTS = ("In article", "Quoted from", "|", ">")


def boilerplate_reference(text):
    if "\n\n" not in text:
        return ""
    body = text[text.index("\n\n") + 2:]
    lines = body.strip().split("\n")
    rulers = [i for i, line in enumerate(lines) if not line.strip().strip("-")]
    kept = lines[:rulers[-1]] if rulers and rulers[-1] > 0 else body.split("\n")
    return "\n".join(line for line in kept
                     if not line.startswith(QUOTE_STARTS) and not any(words in line for words in QUOTE_WORDS))
