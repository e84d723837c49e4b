import os
import tracemalloc
from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hearth.llm import token_links as links
from hearth.llm.tokens import tokenizer_path
from tests.llm.samples import documents, odd_texts, prose

TEXTS = odd_texts() + ["=" * 5000, "\n" * 3001 + "é" * 777, "a▁b", "<|endoftext|> <s> x </s> <0x41>", "héllo 你好 🙂\x00 a",
                       " " * 999 + "x", "日本語のテキスト。", "Ｆｕｌｌ", *(prose(k, 50) for k in range(20))]


@pytest.fixture(scope="module")
def encoded():
    """The tokens of each text on both sides as (id, bytes), or None without tokens."""
    a = Tokenizer.from_file(tokenizer_path())
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=tokenizer_path(name=links.PIECES_FILE))

    def pieces(text):
        whole, at, left = f" {text}", 0, []
        found = a.encode(whole, add_special_tokens=False)
        # The part of a character that a token ends in belongs to the byte-level side alone,
        # so its bytes are taken from the text by the lengths of the tokens.
        for k, token in zip(found.ids, found.tokens):
            left.append((k, whole.encode()[at:at + len(token)]))
            at += len(token)
        right = [(k, bytes([int(b.id_to_piece(k)[1:-1], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode())
                 for k in b.encode(text)]
        same = all(b"".join(x for _, x in side) == whole.encode() for side in (left, right))
        return (left, right) if text and same else None

    return [pieces(t or "") for t in TEXTS]


def plain_groups(left, right):
    """Groups of ids between equal token ends, by sets of ends."""
    def by_end(tokens):
        out, at = {}, 0
        for k, data in tokens:
            at += len(data)
            out[at] = k
        return out

    a, b = by_end(left), by_end(right)
    start = 0
    for cut in sorted(a.keys() & b.keys()):
        yield [k for end, k in a.items() if start < end <= cut], [k for end, k in b.items() if start < end <= cut]
        start = cut


def test_links_match_a_plain_version(spark, encoded, monkeypatch):
    monkeypatch.setattr(links, "ALIGN_BYTES", 40_000)  # several shards
    short = [k for k, t in enumerate(TEXTS) if len(t or "") < 10_000]
    groups = {k: list(plain_groups(*encoded[k])) if encoded[k] else [] for k in short}
    pairs = {k: [(x, y) for a, b in groups[k] for x in a for y in b] for k in short}
    held = Counter(p for k in short for p in set(pairs[k]))
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    want = []
    for k in short:
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups[k])
        want.append((k, *(map(len, encoded[k] or ([], []))), len(groups[k]), len(pairs[k]),
                     sum(held[p] == most[p[0]] for p in pairs[k]), sum(held[p] for p in pairs[k]),
                     sha256(text.encode()).hexdigest() if text else ""))
    found, counts = links.token_links(documents(spark, [TEXTS[k] for k in short], short))
    assert sorted(map(tuple, found.collect())) == want
    assert {(r.a, r.b): r.documents for r in counts.collect()} == held


def test_groups_spell_the_text(spark, encoded):
    rows = {r.doc_id: r for r in links.token_groups(documents(spark, TEXTS)).collect()}
    for k, both in enumerate(encoded):
        sides = both or ([], [])
        assert (rows[k].a, rows[k].b) == tuple([i for i, _ in side] for side in sides)
        assert (sum(rows[k].a_sizes), sum(rows[k].b_sizes)) == tuple(map(len, sides))
        at = [0, 0]
        for sizes in zip(rows[k].a_sizes, rows[k].b_sizes):
            parts = [b"".join(x for _, x in side[i:i + n]) for side, i, n in zip(sides, at, sizes)]
            assert parts[0] == parts[1]
            at = [i + n for i, n in zip(at, sizes)]


def test_empty_table_and_folder(spark):
    folder = os.path.dirname(tokenizer_path())
    assert links.token_links(documents(spark, []), folder)[0].count() == 0


def test_memory_does_not_grow_with_the_batch():
    texts = [prose(k % 50, 400) for k in range(2600)]  # 6 MB, which took 280 MB at once
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["id", "text"])
    paths = links._paths(None)
    list(links._aligned(iter([batch[:1]]), paths))  # loads the tokenizers
    tracemalloc.start()
    try:
        for _, found, _ in links._aligned(iter([batch]), paths):
            links.link_counts(found)
        assert tracemalloc.get_traced_memory()[1] < 150e6
    finally:
        tracemalloc.stop()
