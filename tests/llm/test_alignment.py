from collections import Counter
from functools import reduce
from hashlib import sha256
from itertools import product
from operator import add

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stockflow.llm import alignment
from stockflow.llm.alignment import Aligner, align_tokens, byte_ranges, default_piece_file, read_pieces
from stockflow.llm.byte_pairs import byte_letters, default_byte_pair_file, read_byte_pairs
from tests.llm.corpus import documents, texts

#: Special tokens, a character that one tokenizer reads as a space, runs of white space, text without spaces.
ODD = ["<|endoftext|> </s><s>", "a▁b", "  a   b\n\n  c  ", "日本語と한국어 " * 30, "👩‍👩‍👧é½" * 40, "x" * 4000, " ", "a  b  c"]


@pytest.fixture(scope="module")
def tokenizers():
    return read_byte_pairs(default_byte_pair_file()), read_pieces(default_piece_file())


def expected(rows):
    """The result by the tokenizers' own libraries and a walk through each text's bytes."""
    first = Tokenizer.from_file(default_byte_pair_file())
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=default_piece_file())
    letters = byte_letters()

    def spelled(i):
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    found = []
    for text in rows:
        groups, a, b = [], [], []
        if text:
            a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, spelled(i)) for i in second.encode(text)]
            if not all(b"".join(token for _, token in side) == f" {text}".encode() for side in (a, b)):
                a, b = [], []
        left, right, ends = list(a), list(b), [0, 0]
        while left:
            group = [[], []]
            while not group[0] or ends[0] != ends[1]:
                side = int(ends[0] > ends[1]) if group[0] or group[1] else 0
                i, token = (left, right)[side].pop(0)
                group[side].append(i)
                ends[side] += len(token)
            groups.append(group)
        links = Counter(pair for group in groups for pair in product(*group))
        printed = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        found.append([len(a), len(b), len(groups), links, sha256(printed.encode()).hexdigest() if printed else ""])
    held = Counter(pair for row in found for pair in row[3])
    best = Counter()
    for (i, _), n in held.items():
        best[i] = max(best[i], n)
    for row in found:
        links = row[3]
        row[3:4] = [sum(links.values()), sum(n for (i, j), n in links.items() if held[i, j] == best[i]), sum(n * held[pair] for pair, n in links.items())]
    return [tuple(row) for row in found]


@pytest.mark.parametrize(("range_bytes", "block_bytes"), [(1 << 16, 1 << 24), (150, 2000)])
def test_results_equal_the_libraries_tokens_walked_byte_by_byte(spark, monkeypatch, tokenizers, range_bytes, block_bytes):
    monkeypatch.setattr(alignment, "RANGE_BYTES", range_bytes)
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block_bytes)
    rows = [*texts(), *ODD]
    found = {r[0]: tuple(r)[1:] for r in align_tokens(documents(spark, rows), *tokenizers).collect()}
    assert [found[i] for i in range(len(rows))] == expected(rows)


def test_fragments_compose_in_any_order(tokenizers):
    aligner = Aligner(*tokenizers)
    text = " " + " ".join(text for text in texts() if text)
    whole = aligner.align([text], [0], [len(text.encode())])[0]
    for size in (7, 100, 999):
        parts = aligner.align(*map(list, zip(*byte_ranges(text, size))))
        half = len(parts) // 2
        for found in (reduce(add, parts), reduce(add, parts[:half]) + reduce(add, parts[half:])):
            assert all((getattr(found, name) == getattr(whole, name)).all() for name in ("a", "b", "a_sizes", "b_sizes"))


def test_no_rows(spark, tokenizers):
    assert align_tokens(documents(spark).limit(0), *tokenizers).count() == 0
