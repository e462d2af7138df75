"""Exact round trips through web archives and token files."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from wharf.llm import warc
from wharf.llm.token_files import decode_file, encode_file, read_tokens, write_tokens


def pages() -> list[tuple]:
    """Made-up pages with copies, short ones, and odd text."""
    rng = random.Random(6)
    some = ["<p>" + " ".join(rng.choices(["é", "tag", "\r\n\r\n", "WARC/1.1", "日本"], k=n)) for n in (1, 5, 60, 300, 2000)]
    rows = [(i * 7 % 101, f"http://a.example/{i}\n", rng.choice(some), "x", 1) for i in range(90)]
    return [*rows, (200, None, None, "x", 1), (201, "u", "", "x", 1), (None, "u", some[3], "x", 1), rows[4]]


def test_archive_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 40_000)
    rows = pages()
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, digest string, first int"), f"{tmp_path}/a")
    got = warc.read_archives(spark, f"{tmp_path}/a").collect()
    ids = lambda text: [r[0] for r in rows if r[2] == text and r[0] is not None]
    want = []
    for page_id, _, html, *_ in rows:
        data = (html or "").encode()
        first = min(ids(html)) if len(data) >= 100 and page_id is not None else page_id
        revisit = first if first != page_id else None
        want.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit is not None else "response", revisit))
        payloads = {r.page_id: r.payload for r in got if r.record_type == "response"}
        assert revisit is not None or bytes(payloads[page_id]) == data
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got), key=str) == sorted(want, key=str)


def test_damaged_records_are_refused():
    good = warc.record({"page_id": 1, "url": "u", "payload": b"text", "date": "d", "refers_to": None, "digest": hashlib.sha256(b"text").hexdigest()})
    assert warc.parse(good)["payload"] == b"text"
    for bad in (good[:-1], good.replace(b"text\r", b"tex\r"), good.replace(b"text\r", b"taxt\r"), b"HTTP" + good):
        with pytest.raises(ValueError):
            warc.parse(bad)
    assert list(warc.frames(warc.archive([good]) + warc.EMPTY_FRAME.encode())) == [good]


def test_archives_of_other_tools(spark, tmp_path):
    """A made-up archive with a compressed dictionary and frames of unknown size."""
    body = b"<p>some page</p>" * 20
    sha1 = base64.b32encode(hashlib.sha1(body).digest()).decode()

    def made(kind: str, block: bytes, **fields: str) -> bytes:
        lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{kind}>", *(f"{k.replace('_', '-')}: {v}" for k, v in fields.items())]
        return "\r\n".join(["WARC/1.0", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"

    http = {"Content_Type": "application/http; msgtype=response", "WARC_Target_URI": "http://a.example/"}
    records = [
        made("warcinfo", b"software: made up", Content_Type="application/warc-fields"),
        made("request", b"GET / HTTP/1.1\r\n\r\n", **http),
        made("response", b"HTTP/1.1 200 OK\r\nServer: \xe9\r\n\r\n" + body, WARC_Payload_Digest=f"sha1:{sha1}", **http),
        made("revisit", b"HTTP/1.1 200 OK\r\n\r\n", WARC_Payload_Digest=f"sha1:{sha1}", WARC_Refers_To="<urn:uuid:response>", **http),
    ]
    dictionary = zstandard.train_dictionary(2000, [b"%d some page WARC/1.0 %d" % (i, i * i) * 9 for i in range(300)])
    lead = zstandard.compress(dictionary.as_bytes())
    data = warc.DICTIONARY.to_bytes(4, "little") + len(lead).to_bytes(4, "little") + lead
    for record in records:
        writer = zstandard.ZstdCompressor(dict_data=dictionary).compressobj()
        data += writer.compress(record) + writer.flush()
    (tmp_path / "other.warc.zst").write_bytes(data)
    got = {r.record_type: r for r in warc.read_archives(spark, str(tmp_path)).collect()}
    assert list(map(len, (got["warcinfo"].payload, got["request"].payload, got["response"].payload))) == [17, 0, len(body)]
    assert got["response"].payload_digest == hashlib.sha256(body).hexdigest() and got["response"].record_id == "<urn:uuid:response>"
    assert got["revisit"].payload is None and got["revisit"].payload_digest == f"sha1:{sha1}"
    assert {(r.page_id, r.refers_to) for r in got.values()} == {(None, None)}
    with pytest.raises(ValueError):
        warc.parse(records[2].replace(b"some", b"same"))


def test_coding_round_trip():
    rng = np.random.default_rng(0)
    for ids in (np.zeros(0, int), np.array([7]), np.full(5000, 3), rng.zipf(1.2, 600_000) % 60_000, np.arange(50_000)):
        docs, sizes = np.array([5, 9]), np.array([len(ids) // 3, len(ids) - len(ids) // 3])
        data = encode_file(docs, sizes, ids.astype(np.uint32))
        back = decode_file(data + b"\n")
        assert (back[2] == ids).all() and (back[0] == docs).all() and (back[1] == sizes).all()
    broken = bytearray(encode_file(docs, sizes, ids.astype(np.uint32)))
    broken[-5] ^= 1
    with pytest.raises(ValueError):
        decode_file(bytes(broken))


def test_token_files_match_the_tokenizer(spark, tmp_path):
    definition = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read()
    tokenizer, rng = Tokenizer.from_str(definition), random.Random(9)
    some = ["Hello", "it's", "don't'", "  ", "\n\n", "\t", "\x1c", "\x85", "\xa0", "　", "日本語", "123", "a,b", "é", "<|endoftext|>", "!?", "\r\n"]
    texts = [None, "", " ", "\n", *("".join(rng.choice(some) + rng.choice(["", " "]) for _ in range(rng.randint(1, 60))) for _ in range(300))]
    rows = [(i * 37 % 997, t, "x", 1) for i, t in enumerate(texts)] + [(None, "last", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc string, value int")
    write_tokens(docs, f"{tmp_path}/t", definition, end_id=2, file_bytes=2000)
    got = {r.doc_id: (r.start, r.n_tokens, zlib.crc32(r.ids)) for r in read_tokens(spark, f"{tmp_path}/t").collect()}
    start = 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert got[doc_id] == (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)
    write_tokens(docs.limit(0), f"{tmp_path}/e", definition, end_id=2)
    assert read_tokens(spark, f"{tmp_path}/e").collect() == []
