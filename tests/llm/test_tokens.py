"""Encoding, decoding and counting against the tokenizer libraries."""

import os
import random

import pytest
import tiktoken
from tokenizers import Tokenizer

from ledgerline.llm import bpe, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
#: Made-up texts: odd white space, long runs, several scripts, special strings.
TEXTS = [None, "", " ", "a", "It's  two\n\n spaces ", "naïve café 東京 🙂🙂", "x" * 5000, " " * 300 + "end",
         "a<|endoftext|> b <|endoftext|>", "tab\tand\u00a0no-break\u0085", "12345 67.8", "a b\nc d", "e\u0301"]


def random_texts(n: int) -> list[str]:
    draw = random.Random(5)
    letters = "ab cdé  \n\t.,'!?0ſ漢🙂<|>"
    return ["".join(draw.choices(letters, k=draw.randint(1, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts(spark):
    rows = TEXTS + random_texts(300)
    return spark.createDataFrame(list(enumerate(rows)), "id int, text string"), rows


def test_encoding_matches_library_and_decodes_back(texts):
    df, rows = texts
    ranks = bpe.read_ranks(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = bpe.decode(bpe.encode(df, "text", ranks), "token_ids", ranks)
    for row in coded.collect():
        assert row.token_ids == library.encode_ordinary(rows[row.id] or "")
        assert row.decoded == (rows[row.id] or "")


def test_rare_pieces_encode_alike_without_states(monkeypatch):
    ranks = bpe.read_ranks(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"))
    with_states = [bpe.Transducer(ranks).encode(text.encode()) for text in random_texts(50)]
    monkeypatch.setattr(bpe, "MAX_STATES", 0)
    assert [bpe.Transducer(ranks).encode(text.encode()) for text in random_texts(50)] == with_states


def test_decoder_replaces_broken_bytes_like_python():
    draw = random.Random(6)
    ranks = {bytes((byte,)): byte for byte in range(256)}
    decoder = bpe.Decoder(ranks)
    for _ in range(2000):
        data = bytes(draw.choice([0x41, 0x80, 0xBF, 0xC2, 0xE0, 0xA0, 0xED, 0xF0, 0x90, 0xF4, 0xFF]) for _ in range(8))
        assert decoder.feed(data) + decoder.finish() == data.decode("utf-8", "replace")


def test_counts_match_library(texts):
    df, rows = texts
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    counted = token_counts.count_tokens(df, "text", token_counts.read_vocabulary(path))
    for row in counted.collect():
        assert row.n_tokens == len(library.encode(rows[row.id] or "", add_special_tokens=False).ids)


def test_encoder_keeps_each_word_once():
    ranks = bpe.read_ranks(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"))
    encoder = bpe.Encoder(ranks)
    assert list(encoder.encode("some plain words and plain words"))
    assert "plain" in encoder.words and "words" in encoder.words
    assert not {" " + word for word in encoder.words} & set(encoder)
