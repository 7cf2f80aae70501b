import zlib

from edgetally.llm.sharding import shard_documents


def jump(key, buckets):
    b, j = -1, 0
    while j < buckets:
        b = j
        key = (key * 2862933555777941757 + 1) % 2 ** 64
        j = int((b + 1) * (2 ** 31 / ((key >> 33) + 1)))
    return b


def test_shards_slots_and_growth(spark, documents):
    texts = ["é", None, "", "same", "same"] * 60
    docs = documents(texts).withColumnRenamed("lang", "shard")
    rows = shard_documents(docs, 7).collect()
    keys = {r[0]: r[1] % 2 ** 64 for r in docs.selectExpr("doc_id", "xxhash64(doc_id)").collect()}
    assert len(rows) == 300
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law) == (len(data) + 16, zlib.crc32(data), "key")
        assert r.shard == jump(keys[r.doc_id], 7) and r.grown_shard == jump(keys[r.doc_id], 8)
        assert r.grown_shard in (r.shard, 7)
    for shard in range(7):
        own = sorted((r.doc_id, r.slot) for r in rows if r.shard == shard)
        assert [slot for _, slot in own] == list(range(len(own)))


def test_null_and_repeated_keys_and_no_rows(spark, documents):
    docs = documents(["a"] * 4).selectExpr("if(doc_id = 3, 2, nullif(doc_id, 0)) doc_id", "text")
    rows = shard_documents(docs, 1).collect()
    assert sorted(r.slot for r in rows) == [0, 1, 2, 3]
    assert shard_documents(documents([])).count() == 0
