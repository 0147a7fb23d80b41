"""Packing, mixing, quality, secrets and token storage."""

import os
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pulsewatch.llm.mixing import key_bucket, mix_sources, mixed_documents
from pulsewatch.llm.packing import bucket_lengths, pack_documents
from pulsewatch.llm.quality_model import train_quality_model, with_quality
from pulsewatch.llm.quality_rules import judge_documents, without_frequent_lines
from pulsewatch.llm.range_coder import CorruptBlock, FrequencyTable, decode, encode
from pulsewatch.llm.secret_scan import candidates
from pulsewatch.llm.token_store import ids_checksum, read_store, tokenizer_path, write_store
from pulsewatch.llm.words import word_hashes


def test_bucket_lengths_are_optimal():
    counts = {3: 5, 4: 1, 9: 7, 10: 2, 30: 1, 31: 4}
    padding = lambda ends: sum(c * (min(e for e in ends if e >= n) - n) for n, c in counts.items())
    for k in (1, 2, 3, 6, 9):
        best = min(padding([*x, 31]) for x in combinations([3, 4, 9, 10, 30], min(k, 6) - 1))
        assert padding(bucket_lengths(counts, k)) == best and len(bucket_lengths(counts, k)) <= k


def test_packing_covers_every_token_once(docs):
    from tokenizers import Tokenizer

    # A made-up text without spaces, which is one word but many tokens.
    docs = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame([(900, "f(a1,b2);" * 300)], "doc_id long, text string"))
    file = tokenizer_path()
    packed = pack_documents(docs, file, buckets=3, max_length=500, token_budget=2000)
    tokenizer = Tokenizer.from_file(file)
    whole = [(r.doc_id, tokenizer.encode(r.text, add_special_tokens=False).ids + [2]) for r in docs.collect() if (r.text or "").strip()]
    rows = packed.collect()
    want = [(str(d), k, len(x[k : k + 500]), x[k : k + 500]) for d, x in whole for k in range(0, len(x), 500)]
    assert sorted((str(r.doc_id), r.first_token, r.n_tokens, r.ids) for r in rows) == sorted(want)
    assert sum(r.doc_id == 900 for r in rows) > 1
    batches = packed.groupBy("batch").agg(F.count("*").alias("n"), F.max("slot").alias("s"), F.first("bucket_length").alias("b"))
    assert all(r.n == r.s + 1 and r.n * r.b <= 2000 for r in batches.collect())
    assert pack_documents(docs.limit(0), file).count() == 0


def test_sampling_keys_spread_over_buckets(spark):
    rows = spark.range(200_000).select(F.col("id") % 3, (-F.log(F.rand(5)) / F.get(F.array(F.lit(0.05), F.lit(0.1), F.lit(1.0)), F.col("id") % 3)).alias("key"))
    placed = rows.toDF("weight", "key").withColumn("bucket", key_bucket(F.col("key")))
    for counted in (placed, placed.where("weight = 0")):
        assert counted.groupBy("bucket").count().agg(F.max("count")).first()[0] < 0.002 * counted.count()
    spans = placed.groupBy("bucket").agg(F.min("key").alias("low"), F.max("key").alias("high")).orderBy("bucket").collect()
    assert all(a.high < b.low for a, b in zip(spans, spans[1:]))


def test_mix_meets_targets(docs):
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count()
    for source in {r.source for r in rows}:
        mine = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 1
        assert all(0 <= r.taken <= 2 * r["size"] for r in mine)
    again = mix_sources(docs.repartition(5)).collect()
    key = lambda r: (str(r.doc_id), r["size"], r.taken)
    assert sorted(map(key, rows)) == sorted(map(key, again))
    assert mixed_documents(docs).columns == docs.columns


def test_rules_reject_lines_that_everyone_has(spark):
    # Digits don't tell lines apart, so the texts differ in letters.
    letters = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    own = F.concat_ws(" ", *[F.concat(letters, F.lit(k)) for k in "klmnopqrstuv"])
    common = F.lit("Subscribe to our newsletter for more of the same every day of the week")
    rows = spark.range(80).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 60, F.concat_ws("\n", own, common)).otherwise(common).alias("text"), F.lit("h").alias("source")
    )
    kept = {r.doc_id: (r.kept, r.n_left) for r in judge_documents(rows).collect()}
    assert kept[0] == (True, 12) and kept[70] == (False, 0)
    assert without_frequent_lines(rows).where(F.col("text").contains("newsletter")).count() == 0


def test_template_lines_around_one_own_line_are_frequent(spark):
    # Made-up pages: ten lines that all share around one line of their own, and 60 copies of another page.
    letters = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    own = F.concat_ws(" ", *[F.concat(letters, F.lit(k)) for k in "klmnopqrstuv"])
    template = [F.lit(f"template line {k} of every page") for k in "abcdefghij"]
    pages = spark.range(120).select("id", F.concat_ws("\n", *template[:5], own, *template[5:]).alias("text"))
    copies = spark.range(200, 260).select("id", F.lit("a page that was copied often\nand has two lines of its own").alias("text"))
    rows = pages.union(copies).select(F.col("id").alias("doc_id"), "text", F.lit("h").alias("source"))
    left = {r.doc_id: r.n_left for r in judge_documents(rows).collect()}
    assert {left[i] for i in range(120)} == {12} and {left[i] for i in range(200, 260)} == {13}


def test_few_words_or_a_small_share_left_reject_a_document(spark):
    # Made-up pages of one host: 60 hold both common lines, and each of the others is one case.
    common, long = "a line of nine words that all pages have", " ".join(f"{a}{b}" for a in "abcdefghijkl" for b in "mnopqrstuvwx")
    name = lambda i: "".join("abcdefghij"[int(d)] for d in str(i))
    texts = {i: f"{common}\n{long}\n{name(i)}" for i in range(60)}
    own = "these are ten words that no other page has here"
    texts |= {100: f"{common}\ntwo own", 101: f"{long}\n{own}", 102: f"{common}\n{own}", 103: own + " too"}
    rows = spark.createDataFrame([(i, t, "h") for i, t in texts.items()], "doc_id long, text string, source string")
    found = {r.doc_id: (r.n_left, r.kept) for r in judge_documents(rows).collect() if r.doc_id >= 100}
    assert found == {100: (2, False), 101: (10, False), 102: (10, True), 103: (11, True)}


def test_every_secret_of_a_word_is_a_candidate(spark):
    # All keys, passwords and tokens here are made up for the test.
    key_id, key, name = "AKIAQQ7EXAMPLE2QQQQ", "wJalr7MadeUpForTheTest/K7MDENG+bPx", "5f3c9a7e21b04d6688aa"
    texts = [
        f"{key_id}:{key}",
        f'{{"id":"{name}","password":"hunter2","next":"{key}"}}',
        f"https://host.example/a/path/with/2/long/parts?x={name}&token=abcdefghijklmnopqrstuvwxyz",
        "my password is hunter2.",
        "password=p@ss!word",
        "nothing to see in hunter2 or abcdefghijklmnopqrstuvwxyz",
        "token=" + "," * 50_000,
    ]
    rows = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {i: [] for i in range(len(texts))}
    for r in candidates(rows).collect():
        found[r.doc_id].append(r.candidate)
    assert found[0] == [key_id, key]
    assert {name, "hunter2", key} <= set(found[1])
    assert {name, "abcdefghijklmnopqrstuvwxyz"} <= set(found[2])
    assert "hunter2" in found[3] and "p@ss!word" in found[4] and not found[5] and not found[6]


def test_quality_model_agrees_with_held_out_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").select("doc_id", "quality")
    model = train_quality_model(docs)
    judged = with_quality(docs, model).join(labels, "doc_id").where("quality is not null")
    right = judged.agg(F.avg(((F.col("quality_score") >= 0.5) == (F.col("quality") == 1)).cast("double"))).first()[0]
    assert right > 0.95
    assert with_quality(docs.limit(1).withColumn("text", F.lit(None).cast("string")), model).first().quality_score == 0


def test_range_coder_round_trip_and_checkpoints():
    rng = np.random.default_rng(1)
    for n in (0, 1, 1023, 1025, 600_000):
        ids = np.minimum(rng.geometric(0.01, n), 4999).astype(np.uint32)
        table = FrequencyTable.from_counts(np.bincount(ids, minlength=5000))
        block = encode(ids, table)
        assert (decode(*block, n, table) == ids).all()
        assert (decode(*block, n, table, first=n * 2 // 3) == ids[n * 2 // 3 :]).all()
    with pytest.raises(CorruptBlock):
        decode(b"\0" + block[0][1:], *block[1:], n, table)


def test_token_store_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_store(docs, str(tmp_path / "store"), file, end_id=2)
    rows = read_store(spark, str(tmp_path / "store"), ids_checksum).orderBy("start").collect()
    whole = [(r.doc_id, Tokenizer.from_file(file).encode(r.text or "", add_special_tokens=False).ids + [2]) for r in docs.collect()]
    want = [(-1 if d is None else d, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for d, x in whole]
    found = [(-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.digest) for r in rows]
    assert sorted(found) == sorted(want) and [f[0] for f in found] == sorted(f[0] for f in found)
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]


def test_word_hashes_follow_the_words():
    texts = ["a b  a", None, "\n\tb a", "", "ab"]
    hashes, rows, _ = word_hashes(pa.array(texts))
    assert np.diff(rows).tolist() == [3, 0, 2, 0, 1]
    assert hashes[0] == hashes[2] == hashes[4] and hashes[1] == hashes[3] and len(set(hashes.tolist())) == 3
