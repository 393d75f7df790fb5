"""Sharding: gapless slots, balance by weight, and few moves when the shards change."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shipflow.llm import jobs, sharding


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_every_document_has_a_place(spark, data_root, name):
    docs = spark.read.parquet(f"{data_root}/{name}/documents.parquet").select("doc_id", "text").collect()
    got = jobs.sharded_documents(spark, f"{data_root}/{name}").collect()
    facts = lambda text: (len((text or "").encode()) + 1, zlib.crc32((text or "").encode()))
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter((d.doc_id, *facts(d.text)) for d in docs)
    slots, of_key = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        of_key[r.doc_id].add((r.shard, r.grown_shard))
        assert r.law == "key" and r.grown_shard in (r.shard, 16)
    assert set(slots) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(places) == 1 for places in of_key.values())
    assert 0.3 < Counter(r.grown_shard for r in got)[16] / (len(got) / 17) < 1.7


def shares(df, weights):
    return df.select("id", sharding.rendezvous_shard([F.col("id")], weights).alias("s"))


def test_weights_and_moves(spark):
    ids = spark.range(40_000)
    old, new = {0: 1, 1: 2, 5: 1, 6: 0}, {0: 1, 1: 4, 5: 1}
    count = Counter(r.s for r in shares(ids, old).collect())
    assert set(count) == {0, 1, 5} and all(math.isclose(count[s], 10_000 * old[s], rel_tol=0.05) for s in count)
    moves = shares(ids, old).join(shares(ids, new).withColumnRenamed("s", "t"), "id").where("s != t").collect()
    assert {r.t for r in moves} == {1} and len(moves) < 8_000
    gone = shares(ids, old).join(shares(ids, {0: 1, 1: 2}).withColumnRenamed("s", "t"), "id").where("s != t")
    assert {r.s for r in gone.collect()} == {5}
    with pytest.raises(ValueError):
        sharding.rendezvous_shard([F.col("id")], {3: 0})


def test_odd_records_and_files(spark, run_dir):
    rows = [(None, "x", 1)] * 50 + [(7, None, 2)] * 300 + [(i, "t", 3) for i in range(50)]
    records = spark.createDataFrame(rows, "doc_id bigint, text string, slot int").repartition(5)
    placed = sharding.shard_records(records, ["doc_id", "text"], {0: 1, 1: 1, 2: 1})
    assert placed.columns == ["doc_id", "text", "shard", "slot"] and placed.count() == 400
    assert placed.where("doc_id = 7 AND text IS NULL").select("shard").distinct().count() == 1
    sharding.write_shards(placed, f"{run_dir}/shards", rows_per_file=40)
    files = spark.read.parquet(f"{run_dir}/shards").select("*", F.input_file_name().alias("file")).collect()
    assert Counter((r.doc_id, r.text, r.shard, r.slot) for r in files) == Counter(map(tuple, placed.collect()))
    assert max(Counter(r.file for r in files).values()) <= 40
    assert sharding.shard_records(records.limit(0), ["doc_id"], {0: 1}).count() == 0
