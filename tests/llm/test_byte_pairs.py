import numpy as np
import pytest
from tokenizers import Tokenizer

from stockflow.llm import byte_pairs
from stockflow.llm.byte_pairs import decode_texts, default_byte_pair_file, encode_texts, read_byte_pairs
from tests.llm.corpus import documents, texts

#: Special tokens and parts of them, runs of one letter and of spaces, white space of several kinds, many words without spaces.
ODD = [
    "<|endoftext|>",
    "a <|endoftext|>  <|endoftext|>b<|endoft",
    "x" * 50_000,
    " " * 3000 + "end",
    "a\n\n  b \t c  d　e \x1c f",
    "It's they'll 12½ ²३ don’t",
    "日本語と한국어" * 500,
    "👩‍👩‍👧 é é \x00",
]


@pytest.fixture(scope="module")
def vocabulary():
    return read_byte_pairs(default_byte_pair_file())


def test_texts_are_encoded_as_the_library_does_and_decode_to_themselves(spark, vocabulary):
    rows = [*texts(), *ODD]
    encoded = encode_texts(documents(spark, rows), vocabulary)
    found = {r.doc_id: r for r in decode_texts(encoded, vocabulary).collect()}
    expected = Tokenizer.from_file(default_byte_pair_file()).encode_batch([text or "" for text in rows], add_special_tokens=False)
    for i, text in enumerate(rows):
        assert found[i].ids == expected[i].ids
        assert found[i].text == (text or "")


def test_every_character_in_several_places(vocabulary):
    letters = [chr(i) for i in range(0x3100) if not 0xD800 <= i < 0xE000]
    rows = [f"a{c}{c}b 1{c} '{c}  {c}" for c in letters]
    expected = Tokenizer.from_file(default_byte_pair_file()).encode_batch(rows, add_special_tokens=False)
    assert [np.frombuffer(ids, np.int32).tolist() for ids in vocabulary.encode(rows)] == [found.ids for found in expected]


def test_new_fragments_are_cut_into_words_as_one_text(monkeypatch):
    vocabulary = read_byte_pairs(default_byte_pair_file())
    monkeypatch.setattr(byte_pairs, "JOINED_FRAGMENTS", 40)
    rows = [" ".join(f"w{i * j}, it's\n\n  {i}.{j}" for j in range(20)) + end for i in range(20) for end in ("", " ", "\n", " \n ")]
    rows += [None, "", " a", "a " * 100, "a\tb\n" * 100]
    calls, cut = [], vocabulary.words

    class Words:
        def findall(self, text):
            calls.append(text)
            return cut.findall(text)

    vocabulary.words = Words()
    found = [np.frombuffer(ids, np.int32).tolist() for ids in vocabulary.encode(rows)]
    expected = Tokenizer.from_file(default_byte_pair_file()).encode_batch([text or "" for text in rows])
    assert found == [own.ids for own in expected]
    assert len(calls) < len({part for text in rows if text for part in vocabulary.fragments(text)}) / 4
    assert vocabulary.encode(rows) == vocabulary.encode(rows[::-1])[::-1]


def test_no_token_crosses_a_forced_boundary(vocabulary):
    assert not vocabulary.joined[ord("e"), ord(" ")]
    assert vocabulary.joined[ord(" "), ord("e")]


def test_ids_that_cut_a_character_decode_to_replacements(spark, vocabulary):
    half = vocabulary.tokens.index("é".encode()[:1])
    rows = spark.createDataFrame([(1, [half]), (2, []), (3, None), (1, [64])], "doc_id bigint, ids array<int>")
    assert sorted((r.doc_id, r.text) for r in decode_texts(rows, vocabulary).collect()) == [(1, "a"), (1, "�"), (2, ""), (3, "")]


def test_no_rows(spark, vocabulary):
    assert decode_texts(encode_texts(documents(spark).limit(0), vocabulary), vocabulary).count() == 0
