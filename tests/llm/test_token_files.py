import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hearth.llm import token_files
from hearth.llm.section_tokens import section_tokens
from hearth.llm.token_files import frame, read_records, token_file_digests, write_token_files
from hearth.llm.tokens import TextEncoder, tokenizer_path
from hearth.session import fresh_folder
from tests.llm.samples import documents, odd_texts, prose


def plain():
    t = Tokenizer.from_file(tokenizer_path())
    t.encode_special_tokens = True
    return lambda x: t.encode(x or "", add_special_tokens=False)


def test_pieces_encode_like_whole_texts():
    r, encode = random.Random(1), plain()
    signs = list("ab1!'\" \n\t ,.é×÷à«  　中😀st\x1c\x85\x00 ") + ["'s", "n't", "<|endoftext|>"]
    texts = odd_texts() + ["".join(r.choices(signs, k=r.randint(0, 40))) for _ in range(5000)]
    ids, ends = TextEncoder(tokenizer_path()).encode(pa.array(texts))
    for k, text in enumerate(texts):
        assert ids[ends[k]:ends[k + 1]].tolist() == encode(text).ids, repr(text)[:200]


def test_round_trip(spark):
    texts, encode, at = odd_texts() + [prose(k, 30) for k in range(200)], plain(), 0
    rows = {r.doc_id: r for r in token_file_digests(documents(spark, texts).repartition(5)).collect()}
    for k, text in enumerate(texts):
        ids = np.array([*encode(text).ids, 0], "<u4")
        assert tuple(rows[k]) == (k, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    again = documents(spark, ["a", "b", "b"], [None, 3, 3])
    assert sorted((r.doc_id or -1, r.start) for r in token_file_digests(again).collect()) == [(-1, 0), (3, 2), (3, 4)]
    assert token_file_digests(documents(spark, [])).count() == 0


def test_files_are_read_and_summed_by_one_process_a_task(spark, capsys):
    texts = [prose(k, 30) for k in range(20)]
    token_file_digests(documents(spark, texts)).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1


def test_index_fetches_records_in_any_order(spark, tmp_path):
    index = write_token_files(documents(spark, ["one", "two words"]), str(tmp_path / "files"), tokenizer_path()).collect()
    for row in index:
        with open(row.file, "rb") as f:
            f.seek(row.offset)
            assert len(frame(next(read_records(f)))) == row.length


def test_damage_is_noticed(tmp_path):
    for at in (3, 9, 14, -2):
        data = bytearray(frame(b"some data"))
        data[at] ^= 1
        (tmp_path / "x").write_bytes(data)
        with open(tmp_path / "x", "rb") as f, pytest.raises(ValueError):
            list(read_records(f))


def test_section_tokens_match_offsets(spark):
    texts, encode = odd_texts() + ["a\n\n\nb", "\n", "line\n \n  next"], plain()
    rows = section_tokens(documents(spark, texts), ["source", "text"]).collect()
    for k, text in enumerate(texts):
        whole = f"s{k % 3}\n{text or ''}"
        mine = sorted((r for r in rows if r.doc_id == k), key=lambda r: (r.start, r.end, r.field != "source"))
        assert "".join(whole[r.start:r.end] for r in mine) == whole
        lines = [(r.start, r.end) for r in mine]
        size = [len(whole[:x].encode()) for x in range(len(whole) + 1)] if len(whole) < 10_000 else range(len(whole) * 3)
        counts = [0] * len(lines)
        if len(whole) < 10_000:
            at = 0
            lengths = TextEncoder(tokenizer_path()).byte_lengths()
            for n in lengths[encode(whole).ids].tolist():
                parts = [min(at + n, size[b]) - max(at, size[a]) if b > a else 0 for a, b in lines]
                counts[parts.index(max(parts))] += 1
                at += n
            assert [r.n_tokens for r in mine] == counts
        assert sum(r.n_tokens for r in mine) == len(encode(whole).ids)


def test_tokenizer_folder_is_a_parameter():
    assert tokenizer_path("/some/folder") == os.path.join("/some/folder", "byte_bpe_50k.json")


def test_rows_without_ids_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(token_files, "DOCUMENTS_A_FILE", 50)
    texts, ids = [prose(k, 20) for k in range(400)], [None] * 250 + [7] * 100 + list(range(-25, 25))
    index = write_token_files(documents(spark, texts, ids).repartition(3), fresh_folder(spark, "tokens"), tokenizer_path())
    rows = sorted((r.part, r.offset, r.id) for r in index.collect())
    assert len(rows) == 400 and len({part for part, _, id in rows if id is None}) > 2
    assert [id for *_, id in rows] == sorted(ids, key=lambda id: (id is not None, id or 0))


def test_encoder_that_forgot_encodes_alike():
    encoder, texts = TextEncoder(tokenizer_path()), pa.array([prose(k, 20) for k in range(40)])
    first = encoder.encode(texts)[0]
    encoder.forget()
    assert len(encoder.hashes) == 0 and (encoder.encode(texts)[0] == first).all()
