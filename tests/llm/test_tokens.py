import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from stockflow.llm.tokens import PieceCounts, Vocabulary, count_tokens, default_vocabulary_file, read_vocabulary
from tests.llm.corpus import documents, texts

#: Scores with many ties, so that the order of candidates matters.
TIES = {"▁": -2.0, "▁a": -3.0, "a": -2.0, "b": -2.0, "ab": -4.0, "ba": -4.0, "aba": -6.0, "bab": -5.0, "▁ab": -6.0, "é": -1.0}


def library_counts(vocabulary, rows):
    pieces = [("<unk>", 0.0), *vocabulary.pieces.items()]
    if vocabulary.byte_fallback:
        pieces += [(f"<0x{i:02X}>", 0.0) for i in range(256)]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="first")
    return [len(found.ids) for found in tokenizer.encode_batch([text or "" for text in rows], add_special_tokens=False)]


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_ties_and_unknown_characters(byte_fallback):
    vocabulary = Vocabulary(TIES, byte_fallback)
    rows = ["abab", "aabbabab babab", " a  b ", "azzb éz zé", "日a本", "▁ab", "ababababababa" * 5, "\n", ""]
    pieces = PieceCounts(vocabulary)
    assert [pieces.of_text(text) for text in rows] == library_counts(vocabulary, rows)


def test_counts_match_the_library(spark):
    vocabulary, rows = read_vocabulary(default_vocabulary_file()), texts()
    found = {r.doc_id: r.n_tokens for r in count_tokens(documents(spark, rows), vocabulary).collect()}
    assert [found[i] for i in range(len(rows))] == library_counts(vocabulary, rows)
    assert count_tokens(documents(spark).limit(0), vocabulary).count() == 0
