"""Encoding equals the plain tokenizer libraries, decoding restores bytes, packing keeps every token."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from strata.llm.byte_bpe import PATTERN, RANKS, byte_bpe, decode_texts, encode_texts, read_ranks
from strata.llm.packing import VOCABULARY, pack_documents
from strata.llm.tokens import tokenizer_path, word_encoder

ODD = [None, "", " ", "\n\n  x", "a  b", "don't 's 'S we'll", "x  y z \u0085q", "é É ế ñandú", "日本語 テキスト", "👩‍👩‍👧 emoji 🙂🙂",
       "12 345,67 ½ ²", "<|endoftext|> <|startoftext|>", " a  b\x1cc\x1dd\x85e\x0bf", "A" * 3000, "ab " * 2000, "\t tab\r\nline \r x", " ́x", "\x00\x01 \x7f", "_a_ __b", "ſ İ ß K"]


def made_texts(n=300):
    rng = random.Random(5)
    parts = ["the", " ", "  ", "\n", "'s", "é", "ß", "1", "23", "!", "...", " ", "中", "🙂", "Word", "tion", " ", "-", "'", "\x1f", "​", "́"]
    return ODD + ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 80))) for _ in range(n)]


def test_byte_ids_equal_tiktoken_and_decode_to_the_same_bytes(documents):
    import tiktoken
    path = tokenizer_path(RANKS)
    expected = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    texts = made_texts()
    rows = decode_texts(encode_texts(documents(list(enumerate(texts))), path), path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == expected.encode_ordinary(text), repr(text)
        assert bytes(r.decoded) == text.encode()
    ids = np.array(expected.encode_ordinary("né 🙂"))
    assert byte_bpe(path).offsets(ids)[-1] == len("né 🙂".encode())


def test_word_ids_equal_encoding_whole_texts():
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer_path(VOCABULARY))
    plain.encode_special_tokens = True
    texts = made_texts()
    found = word_encoder(tokenizer_path(VOCABULARY))(pa.array(texts))
    for i, text in enumerate(texts):
        assert found.row(i).tolist() == plain.encode(text or "", add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("size", [8, 4096])
def test_every_token_lies_in_one_piece_and_sequences_need_no_padding(documents, size):
    rng = random.Random(size)
    texts = [*made_texts(40), *(" ".join("word" for _ in range(rng.randrange(1, 300))) for _ in range(60)), "word " * 9000]
    rows = list(enumerate(texts)) + [(3, texts[3])]
    pieces = pack_documents(documents(rows), tokenizer_path(VOCABULARY), size=size).collect()
    encode = word_encoder(tokenizer_path(VOCABULARY))
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.tokens) == 4 * p.length > 0
        docs[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for doc, text in enumerate(texts):
        if doc == 3:
            continue
        parts = sorted(docs[doc], key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.tokens, "<u4") for p in parts])
        assert ids.tolist() == [*encode(pa.array([text])).row(0).tolist(), 2]
        assert [p.start for p in parts] == np.cumsum([0, *(p.length for p in parts)])[:-1].tolist()
        assert {p.doc_tokens for p in parts} == {len(ids)}
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        total = sum(p.length for p in parts)
        assert [p.offset for p in parts] == np.cumsum([0, *(p.length for p in parts)])[:-1].tolist()
        assert total <= size and total & (total - 1) == 0
    assert pack_documents(documents([]), tokenizer_path(VOCABULARY)).count() == 0
