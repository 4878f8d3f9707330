"""Encoding and token files against the tokenizers library, and the wavelet matrix against plain arrays."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from evmart.llm import token_shards, word_ids
from evmart.llm.bpe import Bpe, encode_documents
from evmart.llm.token_shards import document_checksums, token_occurrences, write_token_shards
from evmart.llm.wavelet import WaveletMatrix

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def bpe() -> Bpe:
    with open(FILE, encoding="utf-8") as file:
        return Bpe(file.read())


@pytest.fixture(scope="module")
def word_memories(bpe) -> list[word_ids.WordIds]:
    """Both encoders with room for a few words only, so that they forget all the time."""
    with open(FILE, encoding="utf-8") as file, pytest.MonkeyPatch.context() as patch:
        patch.setattr(word_ids, "REMEMBERED_PIECES", 20)
        yield [word_ids.WordIds(lambda words: [bpe.encode(word) for word in words]), token_shards._word_ids(file.read())]


# characters newer than the interpreter's Unicode tables may count as letters in one library only
CHARACTERS = st.characters(exclude_categories=["Cs", "Cn"]) | st.sampled_from("aàΣσ'sStT 9½<|endoftext|>")


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet=CHARACTERS, max_size=40))
def test_ids_and_decoded_text_equal_the_librarys(bpe, library, text):
    expected = library.encode(text, add_special_tokens=False).ids
    ids = [i for word in text.encode().split() for i in bpe.encode(word.decode())]
    assert ids == expected
    assert bpe.decode(np.array(ids, int)).decode() == library.decode(expected, skip_special_tokens=False)


PARTS = ["The,", "the", "it's", "IT'S", "a1b22", "x.'s", "=\u0338", "T\u0308", "E\u0301.", "e", "\u0301", "<|endoftext|>", "<|ENDOFTEXT|>", " ", "\n", "É!", "--", "ß?"]


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from(PARTS) | st.text(alphabet=CHARACTERS, max_size=4), max_size=8).map("".join), max_size=5))
def test_pieces_that_are_remembered_give_the_same_ids(word_memories, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    for memory in word_memories:
        ids, offsets = memory.ids(pa.array(texts, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)] == expected


def test_whole_documents(documents, no_documents, texts, library):
    found = encode_documents(documents).collect()
    expected = [(i or 0, library.encode(text or "", add_special_tokens=False).ids) for i, text in texts]
    assert sorted((r.doc_id or 0, r.token_ids) for r in found) == sorted(expected)
    assert encode_documents(no_documents).count() == 0


def test_token_files_give_back_every_document(spark, documents, texts, library, scratch):
    write_token_shards(documents, f"{scratch}/shards", end_id=2)
    found = sorted(document_checksums(spark, f"{scratch}/shards").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((i for i, _ in texts), key=lambda i: i or 0)
    place, contents = 0, []
    for row in found:
        assert row.start == place
        place += row.n_tokens
        contents.append((row.doc_id or 0, row.n_tokens, row.ids_crc32))
    ids = [(i or 0, np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")) for i, text in texts]
    assert sorted(contents) == sorted((i, len(x), zlib.crc32(x.tobytes())) for i, x in ids)
    assert token_occurrences(spark, f"{scratch}/shards", 2).count() == sum(int((x == 2).sum()) for _, x in ids)


def test_no_token_files_without_documents(spark, no_documents, scratch):
    write_token_shards(no_documents, f"{scratch}/none")
    assert document_checksums(spark, f"{scratch}/none").count() == 0


@settings(max_examples=60, deadline=None)
@given(ids=st.lists(st.integers(0, 70_000) | st.integers(0, 3), max_size=1500))
def test_wavelet_matrix_answers_like_the_array(ids):
    array = np.array(ids, np.uint32)
    matrix = WaveletMatrix.build(array)
    assert matrix.all().tolist() == ids
    for place in range(0, len(ids), 97):
        token = ids[place]
        assert matrix.access(place) == token
        assert matrix.count(token) == ids.count(token) and matrix.count(token, place) == ids[:place].count(token)
        assert matrix.occurrence(token, ids[:place].count(token)) == place
    assert matrix.count(1 << 20) == 0
