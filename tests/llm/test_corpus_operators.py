"""Corpus operators against brute force, exact round trips and held-out
labels, on small rows made up here, odd rows included."""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

import corpus_pipeline
from actaflow.llm import archives as A
from actaflow.llm import bpe, decontaminate, jobs, secrets, tokenfiles, wordcache
from actaflow.llm import multiset as M
from actaflow.llm.binaryfiles import read_binary, write_binary
from actaflow.llm.bitslice import linked_groups
from actaflow.llm.boilerplate import drop_boilerplate
from actaflow.llm.components import connected_components
from actaflow.llm.decontaminate import leaks
from actaflow.llm.quality import fit_quality, quality_score
from actaflow.llm.secrets import candidates, common_words, judge, train_forest
from actaflow.llm.simhash import near_duplicates
from actaflow.llm.tokencount import frequent_lengths, token_counts
from actaflow.llm.tokenfiles import read_token_files, write_token_files
from actaflow.llm.wavelet import Shard, Wavelet, load_shards
from actaflow.llm.wordcache import library_encoder, load_tokenizer, tokenizer_path
from actaflow.sources.tables import fresh_dir

DOCS = "doc_id long, text string, source string, key string, n int"
WORDS = [f"w{i}" for i in range(400)]


def sentence(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up texts with nulls, blanks, repeats, odd signs and clashing column names."""
    texts = [None, "", " \n\t ", "One word", "A\x1cb  c d <|endoftext|>e", "İΣς ß é é 漢字 😀 can't 12՘", "x" * 3000,
             sentence(1), sentence(1), sentence(1) + " more", sentence(2, 20_000)]
    rows = [(i, t, "s", "k", 1) for i, t in enumerate(texts)] + [(None, sentence(1), None, None, None), (3, "One word", "s", "k", 1)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def print_of(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    parts = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(odd, empty):
    rows = near_duplicates(odd).collect()
    prints = {(r.doc_id, print_of(r.text)) for r in odd.collect()}
    assert {(r.doc_id, r.fp % 2 ** 64) for r in rows} == prints
    for r in rows:
        near, size = {r.fp % 2 ** 64}, 0
        while len(near) > size:
            size = len(near)
            near = {f for _, f in prints if any((f ^ g).bit_count() <= 3 for g in near)}
        assert r.component_id == min(i for i, f in prints if f in near and i is not None)
    assert near_duplicates(empty).count() == 0


@pytest.mark.parametrize("radius", [1, 3, 6])
def test_bit_sliced_links_match_all_pairs(radius):
    draw = np.random.default_rng(radius)
    base = draw.integers(0, 2 ** 63, 5, dtype=np.uint64)
    fps = base[draw.integers(0, 5, 300)] ^ np.uint64(1) << draw.integers(0, 64, 300).astype(np.uint64)
    keys = np.sort(draw.integers(0, 4, 300))
    root = np.arange(300)
    for i in range(300):
        for j in range(i + 1, 300):
            if keys[i] == keys[j] and int(fps[i] ^ fps[j]).bit_count() <= radius:
                root[root == max(root[i], root[j])] = min(root[i], root[j])
    assert (linked_groups(keys, fps, radius) == root).all()


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 90)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 1 for i in range(2, 61)}, 100: 90}


@pytest.mark.parametrize("limit", [1000, 0])
def test_boilerplate_goes_except_from_its_first_page(spark, odd, empty, limit):
    pages = [(i, f"Menu\npage {i}\n\nMenu", "a", "k", 1) for i in range(10)] + [(50, "Menu\nalone", "b", "k", 1), (51, None, None, None, None)]
    docs = spark.createDataFrame(pages, DOCS)
    out = drop_boilerplate(docs, ratio=0.5, min_pages=3, broadcast_lines=limit)
    assert out.columns == docs.columns
    text = {r.doc_id: r.text for r in out.collect()}
    assert text == {0: pages[0][1], **{i: f"page {i}\n" for i in range(1, 10)}, 50: "Menu\nalone", 51: None}
    assert drop_boilerplate(odd, broadcast_lines=limit).count() == odd.count() and drop_boilerplate(empty).count() == 0


def test_fingerprints_add_and_subtract(odd, spark):
    texts = spark.createDataFrame([("a\nb\nc\nb", "b\n\nc\na\nb", "c\nb", "a\nb")], "x string, y string, part string, rest string")
    fp = {c: M.fingerprint(F.col(c)) for c in texts.columns}
    r = texts.select(M.delete(fp["x"], fp["part"]) == fp["rest"], M.insert(fp["rest"], fp["part"]) == fp["y"],
                     M.likeness(fp["x"], fp["y"]), M.likeness(fp["x"], fp["rest"]) < 1).first()
    assert tuple(r) == (True, True, 1.0, True)
    assert odd.select(M.as_text(M.fingerprint(F.col("text"))).alias("f")).where("length(f) = 1008").count() == odd.count()


def test_each_group_of_lanes_hashes_the_paragraph(spark):
    found = spark.range(1).select(M.fingerprint(F.lit("one paragraph"))).first()[0]
    hashes = [xxh64_intdigest(b"one paragraph", xxh64_intdigest(seed.to_bytes(4, "little"), 42)) for seed in range(M.HASHES)]
    assert found == [*(h >> i & M.ONES for h in hashes for i in range(M.WIDTH)), 1]


def test_fingerprints_of_very_long_texts(spark):
    text = lambda name: F.array_join(F.transform(F.sequence(F.lit(1), F.lit(20_000)), lambda i: F.concat(F.lit(name), i.cast("string"))), "\n")
    prints = spark.range(1).select(M.fingerprint(text("a")).alias("a"), M.fingerprint(text("b")).alias("b"))
    r = prints.select(M.likeness(F.col("a"), F.col("b")), M.likeness(F.col("a"), F.col("a")),
                      M.delete(M.insert(F.col("a"), F.col("b")), F.col("b")) == F.col("a"), M.insert(F.col("a"), F.col("b"))[M.WIDTH * M.HASHES]).first()
    assert r[0] < 0.4 and tuple(r)[1:] == (1.0, True, 40_000)


@pytest.mark.parametrize("copies", [16_384, 20_000])
def test_fingerprints_of_repeated_paragraphs(spark, copies):
    one, two = (M.fingerprint(F.repeat(F.lit(line + "\n"), F.lit(copies))) for line in ("first line", "other line"))
    row = spark.range(1).select(one.alias("one"), two.alias("two")).select("one", "two", M.likeness(F.col("one"), F.col("two")).alias("near")).first()
    assert row.one != row.two and row.near < 0.3


def test_quality_is_learnt_and_holds_on_new_texts(spark, odd, empty):
    # Made-up texts: good prose, and shouting.
    rows = [(i, sentence(i, 30) if i % 3 else sentence(i, 30).upper() + "!!!", "s", "k", 1) for i in range(300)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = docs.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    trees = fit_quality(docs, labels.where("doc_id < 200"))
    right = docs.where("doc_id >= 200").select(((quality_score(F.col("text"), trees) >= 0.5) == (F.col("doc_id") % 3 != 0)).alias("ok"))
    assert right.where("ok").count() >= 97
    assert odd.where(quality_score(F.col("text"), trees).between(0, 1)).count() == odd.count()
    assert odd.where(quality_score(F.col("text"), fit_quality(empty, labels)) == 0.5).count() == odd.count()


def test_tokens_match_the_library(odd, empty):
    word, byte = tokenizer_path("word_bpe_49k.json"), tokenizer_path("byte_bpe_50k.json")
    coded = odd.select("text", bpe.encode(F.col("text"), word).alias("ids")).select("text", "ids", bpe.decode(F.col("ids"), word).alias("back"))
    for r in coded.collect():
        ids = load_tokenizer(word).encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.back == load_tokenizer(word).decode(ids, skip_special_tokens=False)
    for r in odd.select("text", token_counts(odd, byte).alias("n")).collect():
        assert r.n == len(load_tokenizer(byte).encode(r.text or "", add_special_tokens=False).ids)
    assert empty.select(token_counts(empty, byte)).count() == 0


def test_frequent_pieces_come_from_all_texts(spark):
    """The most frequent piece is one that only the last texts hold."""
    path = tokenizer_path("byte_bpe_50k.json")
    texts = spark.range(0, 3000, 1, 2).select(F.when(F.col("id") < 2500, "early").otherwise(F.repeat(F.lit(" late"), 9)).alias("text"))
    assert frequent_lengths(texts, path, limit=1) == {" late": len(load_tokenizer(path).encode(" late", add_special_tokens=False).ids)}


@pytest.mark.parametrize("block_ids", [30, 8_000_000])
def test_token_files_read_back(spark, odd, empty, monkeypatch, block_ids):
    monkeypatch.setattr(tokenfiles, "BLOCKS", 2)
    path = tokenizer_path("word_bpe_49k.json")
    out = fresh_dir(spark, "test-shards")
    write_token_files(odd, out, path, end_id=2, block_ids=block_ids)
    found = read_token_files(spark, out).orderBy("start").collect()

    def expected(row):
        ids = [*load_tokenizer(path).encode(row.text or "", add_special_tokens=False).ids, 2]
        return row.doc_id, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())

    assert Counter((r.id, r.n_tokens, r.ids_crc32) for r in found) == Counter(map(expected, odd.collect()))
    assert [r.id for r in found] == sorted((r.id for r in found), key=lambda i: -1 if i is None else i)
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(len(found))]
    if block_ids == 30:
        assert read_binary(spark, out).where("path like '%-c001%'").count() > 0


def test_usual_and_unusual_signs_are_encoded_like_the_library():
    """Random texts, made up for the test."""
    path = tokenizer_path("word_bpe_49k.json")
    signs = [*map(chr, range(0x250)), *map(chr, range(0x2000, 0x2030)), "\u0301", "Σ", "'s", "'LL", "<|endoftext|>", *"aB é" * 20]
    rng = np.random.default_rng(0)
    for size in rng.integers(1, 12, 5000):
        text = "".join(rng.choice(signs, size))
        assert np.frombuffer(library_encoder(path).ids(text), "<u4").tolist() == load_tokenizer(path).encode(text, add_special_tokens=False).ids


def test_many_texts_are_encoded_like_the_library():
    """Random texts, made up for the test."""
    path = tokenizer_path("word_bpe_49k.json")
    signs = [*map(chr, range(0x250)), *map(chr, range(0x2000, 0x2030)), "\u0301", "Σ", "'s", "'LL", "<|endoftext|>", "<|ENDOFTEXT|>", *"aB é" * 50]
    rng = np.random.default_rng(1)
    texts = [None, "", " \n", *("".join(rng.choice(signs, size)) for size in rng.integers(1, 40, 3000)), None]
    expected = [load_tokenizer(path).encode(t or "", add_special_tokens=False).ids for t in texts]
    for kind in (pa.string(), pa.large_string()):
        ids, lengths = library_encoder(path).many(pa.array(texts, kind))
        assert lengths.tolist() == list(map(len, expected)) and ids.tolist() == sum(expected, [])


def test_words_in_use_are_not_encoded_again(monkeypatch):
    """Ever new words fill the memory many times over."""
    monkeypatch.setattr(wordcache, "REMEMBERED", 50)
    encoded = Counter()
    cache = wordcache.WordCache(tokenizer_path("word_bpe_49k.json"), lambda piece: encoded.update([piece]) or [len(piece)])
    new = iter(itertools.product("abcdefgh", repeat=4))
    for _ in range(60):
        cache.many(pa.array(["often The the " + " ".join(map("".join, itertools.islice(new, 20)))]))
    assert encoded["often"] == encoded["the"] == 1 and len(encoded) == 1202


def test_wavelet_answers_queries():
    ids = np.random.default_rng(0).integers(0, 40, 1500)
    shard = Shard(np.array([7]), np.array([1500]), Wavelet.of(ids))
    tokens = next(load_shards(shard.dump())).tokens
    assert (tokens.ids() == ids).all() and [tokens.access(i) for i in range(1500)] == ids.tolist()
    for token in range(70):
        places = np.flatnonzero(ids == token).tolist()
        assert tokens.count(token, 300) == sum(p < 300 for p in places)
        assert [tokens.find(token, n) for n in range(len(places) + 1)] == [*places, -1]


def test_leaks_match_every_window(spark, odd, empty):
    items = [(1, sentence(5, 30)), (2, sentence(6, 12)), (3, "too short"), (4, None)]
    changed = items[0][1].split()
    changed[0], changed[15] = "other", "other"
    rows = [(1, sentence(7) + ". " + items[0][1].upper() + " " + sentence(8)), (2, items[1][1].replace(" ", ", ")), (3, " ".join(changed)),
            (4, " ".join(["other", *items[0][1].split()[1:]])), (5, " ".join(items[0][1].split()[:15])), (None, items[1][1])]
    docs, bench = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")

    def parts(text):
        words = re.findall(r"\w+", (text or "").lower())
        return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]

    expected = set()
    for doc, text in rows:
        for item, passage in items:
            have, want = parts(text), parts(passage)
            for at in range(max(1, len(have) - len(want) + 1) if want else 0):
                window = have[at:at + len(want)]
                same = (Counter(window) & Counter(want)).total()
                if same / (len(window) + len(want) - same) >= 0.8:
                    expected.add((doc, item))
    assert {(r.doc_id, r.item_id) for r in leaks(docs, bench).collect()} == expected == {(1, 1), (2, 2), (4, 1), (None, 2)}
    assert leaks(odd, bench).count() == leaks(empty, bench).count() == leaks(docs, empty.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_lightly_edited_passages_are_all_found(spark):
    # Nine shingles each, of which the edited first word changes one: similarity 0.8.
    items = [(i, sentence(1000 + i, 13)) for i in range(1500)]
    docs = spark.createDataFrame([(i, "other " + t.split(" ", 1)[1]) for i, t in items], "doc_id long, text string")
    found = leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.similarity) for r in found) == [(i, i, 0.8) for i, _ in items]


def test_long_items_and_shuffled_joins(spark, monkeypatch):
    """A long item in an edited copy, with nothing broadcast."""
    monkeypatch.setattr(decontaminate, "BROADCAST_ROWS", 0)
    item = sentence(77, 5000).split()
    texts = [" ".join(["before"] * 30 + [w if i % 60 else "edited" for i, w in enumerate(item)] + ["after"] * 30), " ".join(item[:3000]), "a " * 6000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = leaks(docs, spark.createDataFrame([(1, " ".join(item)), (2, "a " * 5000)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.start) for r in sorted(found)] == [(0, 1, 30), (2, 2, 0)]


def test_window_fingerprints(spark):
    rng = random.Random(5)
    rows = [([rng.getrandbits(64) - (1 << 63) for _ in range(n)],) for n in (1, 2, 9, 300, 70_000)]
    for r in spark.createDataFrame(rows, "h array<long>").select("h", decontaminate.simhash(F.col("h")).alias("fp")).collect():
        assert r.fp % (1 << 64) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in r.h) > len(r.h))


def test_copies_are_numbered(spark):
    rng = random.Random(9)
    rows = [([rng.randrange(8) for _ in range(rng.randrange(1, 30))], [rng.randrange(8) for _ in range(rng.randrange(1, 30))]) for _ in range(200)]
    both = F.size(F.array_intersect(decontaminate.numbered(F.col("a")), decontaminate.numbered(F.col("b"))))
    for r in spark.createDataFrame(rows, "a array<long>, b array<long>").select("a", "b", both.alias("n")).collect():
        assert r.n == (Counter(r.a) & Counter(r.b)).total()


def test_rows_without_an_id_are_cleaned_like_others(spark, tmp_path):
    spark.createDataFrame([(1, sentence(5, 30))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, sentence(5, 30)), (None, sentence(1)), (None, sentence(1)), (None, sentence(2)), (7, sentence(2)), (7, sentence(3)), (8, sentence(5, 30))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = corpus_pipeline.drop_leaks(spark, docs, str(tmp_path))
    assert Counter(map(tuple, clean.collect())) == Counter(rows[1:6])
    kept = corpus_pipeline.keep_one_copy(spark, clean, str(tmp_path)).collect()
    assert Counter(map(tuple, kept)) == Counter([rows[1], rows[4], rows[5]])


def test_archives_of_both_versions_become_warc(spark):
    # Made-up captures; the last one is cut off.
    big = b"<p>" + b"z" * 1200
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
    one = (b"filedesc://a.arc 0.0.0.0 19970101000000 text/plain 73\n1 0 Crawler\nURL IP-address Archive-date Content-type Archive-length\n\n"
           + b"".join(b"http://a.example/%s 192.0.2.7 %s text/html %d\n%s\n" % (u, d, len(b), b) for u, d, b in
                      [(b"1", b"19970101", http + big), (b"2 with blank", b"19980203040506", http + big), (b"3", b"x", b"plain\r\n\r\ntext")]))
    two = (b"filedesc://b.arc 0.0.0.0 20000101000000 text/plain 200 - - 0 b.arc 122\n2 0 Crawler\nURL IP-address Archive-date Content-type "
           b"Result-code Checksum Location Offset Filename Archive-length\n"
           + b"http://b.example/ 192.0.2.8 20000101000000 text/html 200 - - 0 b.arc 5000\n" + http + big)
    names = re.search(rb"2 0 Crawler\n.*?\n", two, re.S)[0]
    two, one = two.replace(b" 122\n", b" %d\n" % len(names), 1), one.replace(b" 73\n", b" %d\n" % (one.index(b"\n\nhttp") + 1 - one.index(b"\n") - 1), 1)
    arc, warc = fresh_dir(spark, "test-arc"), fresh_dir(spark, "test-warc")
    write_binary(spark.createDataFrame([(bytearray(A.gzip_member(x)),) for x in (one, two)], "data binary").repartition(2), arc)
    A.write_warc(A.read_arc(spark, arc), warc, rank=F.col("date"))
    rows = {r.url: r for r in A.read_warc(spark, warc).collect()}
    assert len(rows) == 4
    first, second, plain, cut = (rows[u] for u in ("http://a.example/1", "http://a.example/2 with blank", "http://a.example/3", "http://b.example/"))
    assert (first.record_type, first.refers_to, first.date) == ("revisit", second.record_id, "1997-01-01T00:00:00Z")
    assert (second.record_type, second.payload, second.digest) == ("response", big, hashlib.sha1(big).hexdigest())
    assert (plain.record_type, plain.payload, plain.date) == ("resource", b"plain\r\n\r\ntext", "1970-01-01T00:00:00Z")
    assert cut.record_type == "response" and cut.payload == big


def test_archive_dates():
    want = {"1997": "1997-01-01T00:00:00", "19980203040506": "1998-02-03T04:05:06", "1999133225": "1970-01-01T00:00:00",
            "19991332256199": "1970-01-01T00:00:00", "": "1970-01-01T00:00:00", "x": "1970-01-01T00:00:00", "199": "1970-01-01T00:00:00"}
    assert {stamp: A.iso_date(stamp) for stamp in want} == {stamp: date + "Z" for stamp, date in want.items()}


def test_gzip_members_end_in_zero():
    for data in (b"", b"a", os.urandom(17_000_000)):
        member = A.gzip_member(data)
        assert member[-1] == 0 and A.unpacked(member + A.gzip_member(b"b")) == data + b"b"


def test_secrets_are_told_from_lookalikes(spark, odd, empty):
    # Made-up credentials and harmless hashes.
    value = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f"so password={value(i)[:18]} it" if i % 2 else f"see commit {value(i)} there", "s", "k", 1) for i in range(200)]
    found = candidates(spark.createDataFrame(rows, DOCS), F.col("text"), F.col("source"), ["doc_id"])
    model = train_forest(found.where("doc_id < 100").withColumn("label", F.col("doc_id") % 2))
    judged = judge(found.where("doc_id >= 100"), model).collect()
    assert len(judged) == 100 and all((r.score >= 0.5) == bool(r.doc_id % 2) for r in judged)
    assert judge(candidates(empty, F.col("text"), F.col("source"), ["doc_id"]), model).count() == 0
    assert candidates(odd, F.col("text"), F.col("source"), ["doc_id"]).count() == 0


@pytest.mark.parametrize("label, score", [(0, 0.0), (1, 1.0), (None, 0.5)])
def test_labels_of_one_kind_give_one_score(spark, label, score):
    docs = spark.createDataFrame([(1, "so password=0123456789abcdefX it", "s", "k", 1)], DOCS)  # made-up credential
    found = candidates(docs, F.col("text"), F.col("source"), ["doc_id"])
    for labelled in (found, found.limit(0)):
        model = train_forest(labelled.withColumn("label", F.lit(label).cast("int")))
        assert [r.score for r in judge(found, model).collect()] == [score if labelled is found else 0.5]


def test_clues_are_those_of_the_whole_surroundings(spark):
    """Against a plain search of the whole text before and after each value."""
    rng, value = random.Random(4), lambda: "".join(rng.choices("abcXYZ019+/_", k=rng.choice([3, 16, 20]))) + rng.choice(["", "=", "=="])
    part = lambda: rng.choice([value(), value(), " ", " ", "=", ":", ",.", "token", "md5", "Key", "(", "é", "." * 200, "9"])
    texts = ["".join(part() for _ in range(rng.randrange(40))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "s", "k", 1) for i, t in enumerate(texts)], DOCS)
    got = Counter((r.doc_id, r.at, r.value, r.credential, r.harmless, r.assigned, r.unit)
                  for r in candidates(docs, F.col("text"), F.col("source"), ["doc_id"]).collect())
    want = Counter()
    for i, text in enumerate(texts):
        words = re.split(r"[ \t\n\x0b\f\r]+", text)
        for at, word in enumerate(words):
            for m in re.finditer(r"[A-Za-z0-9+/_-]{16,}={0,2}", word):
                if re.search("[0-9]", m[0]):
                    before = " ".join([words[at - 2] if at > 1 else "", words[at - 1] if at else "", word[:m.start()]])
                    after = words[at + 1] if at + 1 < len(words) else ""
                    want[i, at, m[0], *(bool(re.search(p, before, re.A)) for p in (secrets.CREDENTIAL, secrets.HARMLESS, secrets.ASSIGNED)), after[:1].isdigit()] += 1
    assert got == want and len(want) > 300


def test_common_words(spark):
    docs = spark.createDataFrame([("The cat, the hat",), ("the CAT é1x",), ("a dog",), (None,)], "text string")
    assert common_words(docs, F.col("text")) == ["cat", "the"] and common_words(docs, F.col("text"), 1) == ["cat"]
    assert common_words(docs.limit(0), F.col("text")) == []


def test_every_secret_of_a_word_is_a_candidate(spark):
    # Made-up credentials.
    one, two = "wJalr7XUtnFEMI/K7MDENG", "ghp_16C7e42F292c6912E7"
    texts = [f"set aws_secret_access_key={one} now", f"GITHUB_PERSONAL_ACCESS_TOKEN={two}", f"https://a.example/a/long/path/to/some/page?token={two}",
             f'{{"id":"{one}","nothing_to_see_here":"x","password":"{two}"}}', ",".join(f"{one}{i}" for i in range(300)) + f",key:{two}"]
    docs = spark.createDataFrame([(i, t, "s", "k", 1) for i, t in enumerate(texts)], DOCS)
    rows = candidates(docs, F.col("text"), F.col("source"), ["doc_id"]).collect()
    found = {i: [(r.value, r.before) for r in rows if r.doc_id == i] for i in range(5)}
    assert found[0] == [(one, "aws_secret_access_key=")] and found[1] == [(two, "GITHUB_PERSONAL_ACCESS_TOKEN=")]
    assert found[2] == [(two, "example/a/long/path/to/some/page?token=")]
    assert found[3] == [(one, '  {"id":"'), (two, 'nothing_to_see_here":"x","password":"')]
    assert [v for v, _ in found[4]] == [*(f"{one}{i}" for i in range(300)), two] and found[4][-1][1] == f"{one}299,key:"


@pytest.mark.parametrize("job", [jobs.site_lines, jobs.simhash_groups, jobs.byte_token_counts, jobs.word_tokens])
def test_jobs_return_every_document(spark, data_root, job):
    root = os.path.join(data_root, "sf0.001")
    assert job(spark, root).count() == spark.read.parquet(f"{root}/documents.parquet").count()
