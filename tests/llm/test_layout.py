import os
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from disclosure_signals.llm import packing, records, sharding

ROWS = [(k, "word " * (k * 37 % 900)) for k in range(40)] + [(50, None), (51, ""), (52, "x" * 9000), (53, "a <|endoftext|> b")]


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def ids_of(text):
    return Tokenizer.from_file(vocabulary()).encode(text or "", add_special_tokens=False).ids


def test_packing_round_trip(spark):
    documents = spark.createDataFrame(ROWS, "doc_id long, text string")
    pieces = packing.pack_documents(documents, vocabulary(), with_ids=True).collect()
    texts, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.start, p.offset)):
        assert p.start == len(texts.setdefault(p.doc_id, []))
        texts[p.doc_id] += p.ids
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) and p.length == len(p.ids)
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert texts == {k: ids_of(t) + [0] for k, t in ROWS}
    assert all(n <= 1024 and n & (n - 1) == 0 for n in sequences.values())
    assert packing.pack_documents(documents.limit(0), vocabulary()).count() == 0


def test_runs_of_empty_texts_fill_their_sequences():
    packer = packing.Packer(1024, 0)
    for key in range(5000):
        packer.add(key, np.zeros(1, np.uint32))
    packer.finish()
    held = {}
    for piece in packer.closed:
        held[piece[5], piece[7]] = held.get((piece[5], piece[7]), 0) + piece[2]
    assert sum(held.values()) == 5000 and all(size == ids for (_, size), ids in held.items())


def test_checksum_of_known_value():
    assert records.masked_crcs([b"123456789", b"123456789" * 300])[0] == \
        (((0xE3069283 >> 15) | (0xE3069283 << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def test_records_round_trip_and_damage(spark, tmp_path):
    folder = f"file://{tmp_path}/records"
    documents = spark.createDataFrame(ROWS[::-1], "doc_id long, text string")
    index = records.write_records(documents, vocabulary(), 2, folder)
    stored = {r.doc_id: list(struct.unpack(f"<{len(r.ids) // 4}I", r.ids)) for r in records.read_records(spark, folder).collect()}
    assert stored == {k: ids_of(t) + [2] for k, t in ROWS}
    before = 0
    for r in sorted(records.locate_records(records.read_records(spark, folder)).collect(), key=lambda r: r.doc_id):
        assert (r.start, r.n_tokens) == (before, len(stored[r.doc_id]))
        before += r.n_tokens
    assert records.read_records(spark, folder, index.where("doc_id = 52")).count() == 1
    name = index.where("doc_id = 52").first()
    with open(tmp_path / "records" / name.file, "r+b") as file:  # deliberately corrupted for the test
        file.seek(name.position + 30)
        file.write(b"\xff\xff\xff")
    with pytest.raises(Exception, match="damaged record"):
        records.read_records(spark, folder).collect()


def test_shards_move_only_into_the_new_one(spark):
    documents = spark.createDataFrame(ROWS + [(None, "x"), (1, "again")], "doc_id long, text string")
    rows = sharding.shard_documents(documents, 8).collect()
    assert len(rows) == len(ROWS) + 2 and all(r.grown_shard in (r.shard, 8) for r in rows)
    for shard in range(8):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    keys = np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64)
    counts = np.bincount(sharding.jump_hash(keys, 8), minlength=8)
    assert counts.min() > 2300 and (sharding.jump_hash(keys, 1) == 0).all()


def test_jump_hash_equals_one_key_at_a_time():
    def plain(key, shards):
        place, jump = -1, 0
        while jump < shards:
            place = jump
            key = (key * 2862933555777941757 + 1) % 2**64
            jump = int((place + 1) * (2**31 / ((key >> 33) + 1)))
        return place

    keys = np.random.default_rng(2).integers(0, 2**64, 500, np.uint64)
    for shards in (1, 2, 8, 9, 1000):
        assert sharding.jump_hash(keys, shards).tolist() == [plain(int(key), shards) for key in keys]


def test_shards_report_size_and_checksum(spark):
    rows = [(1, "aé"), (2, None), (None, ""), (3, "x" * 100_000), (3, "x" * 100_000)]
    found = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == \
        Counter((d, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t in rows)
    assert sharding.shard_documents(spark.createDataFrame([], "doc_id long, text string"), 8).count() == 0
