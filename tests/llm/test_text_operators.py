"""Text operators against brute force, the tokenizer libraries and exact round trips, on small made-up rows."""

from __future__ import annotations

import collections
import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import zstandard
from tokenizers import Tokenizer

from vendora.llm import jobs, mixing, near_duplicates, pieces, quality_model, repetition, sharding, token_files, top_k, toxicity, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " ", "\n\n", "a", "▁a  b", "é é 😀 \x00", "<s> <|endoftext|> |", "it's 12,5.", " " * 600, "ab" * 400, "x y " * 3000, "the" * 9000,
             "ab" * 512 + " " + "ba" * 512, "information" * 27]


def documents(spark, texts, **columns):
    rows = [(i, t, *(v[i] for v in columns.values())) for i, t in enumerate(texts)]
    types = "".join(f", {name} string" for name in columns)
    return spark.createDataFrame(rows, f"doc_id long, text string{types}")


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with near copies, and the odd texts."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(400)]
    prose = [" ".join(draw.choices(words, k=draw.randint(60, 120))) for _ in range(40)]
    for text in prose[:12]:
        for edits in range(1, 5):
            parts = text.split(" ")
            for _ in range(edits):
                parts[draw.randrange(len(parts))] = "changed"
            prose.append(" ".join(parts).upper() if edits == 1 else " ".join(parts))
    return ODD_TEXTS + prose + prose[:3]


def test_pieces_equal_the_library_and_decode_back(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = pieces.decode_ids(pieces.encode_texts(documents(spark, texts, ids=texts), path), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        wanted = library.encode(texts[row.doc_id] or "", add_eos=True)
        assert row.ids == wanted
        assert row.decoded == library.decode(wanted)


def test_token_files_return_every_documents_ids(spark, texts, workdir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, folder = Tokenizer.from_file(path), f"{workdir}/ids"
    token_files.write_token_files(documents(spark, texts), folder, path)
    start = 0
    for row in token_files.read_token_files(spark, folder).orderBy("doc_id").collect():
        wanted = [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens) == (start, len(wanted))
        assert np.frombuffer(row.ids, "<u4").tolist() == wanted
        start += len(wanted)
    assert [r.doc_id for r in token_files.read_token_files(spark, folder, "doc_id = 9").collect()] == [9]


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicate_groups_equal_brute_force(spark, texts, percent):
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and other and 100 * len(one & other) >= percent * len(one | other):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicates(documents(spark, texts), percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))
    }
    assert len(set(group)) < len(texts)


def test_one_row_stays_of_repeated_rows(spark):
    rows = documents(spark, ["a b c d e f", "x y"])
    kept = near_duplicates.keep_one_of_each_group(rows.unionByName(rows)).collect()
    assert sorted(r.doc_id for r in kept) == [0, 1]


def test_large_groups_are_compared_in_tiles(spark, texts, monkeypatch):
    whole = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 2)
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()} == whole


def test_repetition_counts_equal_brute_force(spark, texts):
    texts = [*texts, "one two three\n" * 40, "same line\nother\nsame line\n\n#|x"]
    for row in repetition.repetition_rules(documents(spark, texts, kept=texts)).collect():
        text = texts[row.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = collections.Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert row.n_words == len(words) and row.word_chars == sum(map(len, words))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert row.n_dup_lines == len(lines) - len(set(lines)) and row.n_repeat_words == len(covered)
        assert row.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))


def test_archives_return_every_page(spark, workdir):
    # made-up pages: equal ones, an empty one, a missing one and an address with a line break
    html = ["<p>a</p>", "<p>a</p>", "", None, "é" * 5000, "<p>a</p>"]
    pages = spark.createDataFrame([(i, "http://x.test/a\r\nb" if i else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    folder = f"{workdir}/archives"
    listing = warc.write_archives(pages, folder, "2024-01-01T00:00:00Z")
    rows = {int(r.record_id.rpartition(":")[2]): r for r in warc.read_archives(spark, folder, listing).collect()}
    assert {i: r.refers_to and int(r.refers_to.rpartition(":")[2]) for i, r in rows.items()} == {0: 5, 1: 5, 2: 3, 3: None, 4: None, 5: None}
    for i, row in rows.items():
        payload = (html[i] or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), warc.payload_digest(payload))
        assert row.payload == (payload if row.record_type == "response" else None)


def test_archives_are_read_with_the_zstandard_library_alone(spark, workdir):
    pages = spark.createDataFrame([(i, "http://x.test", f"<p>page {i}</p>" * 40) for i in range(300)], "page_id long, url string, html string")
    folder = f"{workdir}/archives"
    file = warc.write_archives(pages.coalesce(1), folder, "2024-01-01T00:00:00Z").filter("records > 0").first().file
    raw = Path(folder, file).read_bytes()
    assert raw[:4] == (0x184D2A5D).to_bytes(4, "little")
    end = 8 + int.from_bytes(raw[4:8], "little")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw[8:end])).decompressobj()
    assert reader.decompress(raw[end:]).startswith(b"WARC/1.1\r\n") and reader.unused_data.startswith(zstandard.FRAME_HEADER)


def test_an_archive_of_another_writer_is_read(spark, workdir):
    # made up: a warcinfo record, lower-case field names and no dictionary
    head = "WARC/1.0\r\nwarc-type: {}\r\nwarc-record-id: <urn:x:{}>\r\nwarc-date: 2024-01-01T00:00:00Z\r\ncontent-type: {}\r\ncontent-length: {}\r\n\r\n"
    info, page = b"software: other", b"HTTP/1.1 200 OK\r\ncontent-length: 2\r\n\r\nhi"
    records = [head.format("warcinfo", 1, "application/warc-fields", len(info)).encode() + info, head.format("response", 2, "application/http", len(page)).encode() + page]
    Path(workdir, "a.warc.zst").write_bytes(b"".join(zstandard.compress(r + b"\r\n\r\n") for r in records))
    found = warc.read_archives(spark, workdir, spark.createDataFrame([("a.warc.zst", 2)], "file string, records long")).collect()
    assert [(r.record_type, bytes(r.payload)) for r in found] == [("warcinfo", info), ("response", b"hi")]


def test_a_cut_record_is_refused():
    record = warc.format_record({"WARC-Type": "response", "WARC-Record-ID": "<urn:page:1>", "WARC-Date": "2024"}, b"block")
    assert warc.parse_record(record)[1] == b"block"
    with pytest.raises(warc.DamagedArchive):
        warc.parse_record(record[:-6])


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "CANDIDATE_BLOCK", 16)
    monkeypatch.setattr(top_k, "FAN_IN", 2)
    numbers = np.random.default_rng(3).integers(-3, 4, (120, 4)) / 8
    rows = [(i, v.tolist()) for i, v in enumerate(numbers)] + [(500, None), (600, [0.1, None, 0.2, 0.3]), (700, [float("nan")] * 4)]
    vectors = top_k.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = {tuple(r) for r in top_k.top_k(vectors.filter("vec_id % 10 = 0"), vectors, 5).collect()}
    scores = np.floor(numbers * 1024).astype(int) @ np.floor(numbers * 1024).astype(int).T
    wanted = set()
    for q in range(0, 120, 10):
        order = sorted((i for i in range(120) if i != q), key=lambda i: (-scores[q, i], i))[:5]
        wanted |= {(q, rank, i, int(scores[q, i])) for rank, i in enumerate(order, 1)}
    assert found == wanted


def test_shards_have_near_equal_bytes_and_few_slots_move(spark):
    records = spark.range(5000).selectExpr("id as doc_id", "1 + id % 90 as size").withColumn("virtual_slot", sharding.slot_of(["doc_id"], 256))
    sizes = sharding.slot_sizes(records, "size")
    first = sharding.rebalance(sizes, 4, slots=256)
    loads = [r[1] for r in first.groupBy("shard").sum("bytes").collect()]
    assert len(loads) == 4 and max(loads) - min(loads) < 0.02 * max(loads)
    grown = sharding.rebalance(sizes, 5, first, slots=256)
    moved = first.join(grown.withColumnRenamed("shard", "new"), "virtual_slot").filter("shard != new")
    assert moved.count() <= 256 / 5 + 12
    placed = sharding.assign_shards(records, first, ["doc_id"]).groupBy("shard").agg({"slot": "max", "*": "count"}).collect()
    assert all(r["max(slot)"] == r["count(1)"] - 1 for r in placed)


def test_equal_texts_share_a_shard(spark, workdir):
    texts = [None, "", "a", "b"] * 30 + [f"text {i}" * (i % 9) for i in range(900)]
    documents(spark, texts).write.parquet(f"{workdir}/documents.parquet")
    rows = jobs.document_shards(spark, workdir).collect()
    shards = collections.defaultdict(set)
    for row in rows:
        shards[texts[row.doc_id] or ""].add(row.shard)
        assert row.size == len(texts[row.doc_id] or "") + 8 and row.text_crc32 == zlib.crc32((texts[row.doc_id] or "").encode())
    assert all(len(s) == 1 for s in shards.values())
    for shard in {r.shard for r in rows}:
        places = sorted(r.slot for r in rows if r.shard == shard)
        assert places == list(range(len(places)))


def test_a_document_without_an_id_does_not_break_its_group(spark):
    rows = spark.createDataFrame([(None, "a b c d e f"), (2, "a b c d e f"), (1, "a b c d e f"), (None, "alone")], "doc_id long, text string")
    found = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicates(rows).collect()), key=str)
    assert found == [(1, 1, True), (2, 1, False), (None, 1, False), (None, None, True)]


def test_mixture_meets_targets_in_training_order(spark):
    rows = [(i, None if i % 5 == 4 else f"s{i % 5 % 3}", 1 + i * 7 % 50) for i in range(3000)]
    planned = mixing.plan_mixture(spark.createDataFrame(rows, "doc_id long, source string, size long"))
    total = sum(r[2] for r in rows)
    sources = planned.groupBy("source").agg({"taken": "sum", "target": "max", "source_size": "max"}).collect()
    assert sum(r["max(target)"] for r in sources) == pytest.approx(total)
    assert all(abs(r["sum(taken)"] - r["max(target)"]) <= 50 and r["max(target)"] <= 3 * r["max(source_size)"] for r in sources)
    positions = [r.position for r in mixing.training_order(planned).collect()]
    assert positions == sorted(positions) and 0 <= positions[0] and positions[-1] <= 1


def test_mixture_targets_equal_a_plain_computation(spark):
    # made-up sources whose names sort by code point; small ones with much weight reach three times their size
    sizes = {"Z": 900, "a": 40, "b": 5, "é": 3000, "": 60, "\U0001f600": 7, None: 20}
    rows = [(i, source, size // 5) for source, size in sizes.items() for i in range(5)]
    sizes = {source: 5 * (size // 5) for source, size in sizes.items()}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, wanted, left = {s: 1 + i % 3 for i, s in enumerate(order)}, {}, set(order)
    while True:
        share = (sum(sizes.values()) - sum(wanted.values())) / sum(weights[s] for s in left)
        full = {s for s in left if share * weights[s] > 3 * sizes[s]}
        if not full:
            break
        wanted |= {s: 3 * sizes[s] for s in full}
        left -= full
    assert len(wanted) > 1
    wanted |= {s: share * weights[s] for s in left}
    found = mixing.plan_mixture(spark.createDataFrame(rows, "doc_id long, source string, size long")).select("source", "target").distinct().collect()
    assert {r.source: r.target for r in found} == pytest.approx(wanted)


def test_accuracies_of_known_labellers_are_found():
    draw = np.random.default_rng(4)
    known = np.array([0.97, 0.93, 0.9, 0.85, 0.8, 0.75, 0.65])
    bad = draw.random(60_000) < 0.5
    right, silent = draw.random((len(bad), len(known))) < known, draw.random((len(bad), len(known))) < 0.2
    votes = np.where(silent, 0, np.where(right == bad[:, None], 2, 1))
    patterns, which, counts = np.unique(votes @ 3 ** np.arange(len(known))[::-1], return_inverse=True, return_counts=True)
    chances, accuracies = quality_model.estimate_labels(patterns, counts)
    assert list(accuracies.values()) == pytest.approx(known, abs=0.02)
    assert np.mean((chances[which] > 0.5) == bad) > 0.95


def test_quality_model_rejects_marked_junk(spark):
    draw = random.Random(1)
    word = lambda: "".join(draw.choices("abcdefghij", k=draw.randint(2, 8)))
    clean = [" ".join(word() for _ in range(80)) + "." for _ in range(150)]
    junk = [" ".join(word() + "###" for _ in range(80)) for _ in range(20)] + [(word() + " " + word() + " ") * 50 for _ in range(20)]
    rows = documents(spark, [*clean, *junk, None])
    found = {r.doc_id: r.kept for r in quality_model.score_quality(rows, quality_model.train_quality_model(rows)).collect()}
    assert all(found[i] for i in range(150)) and not any(found[i] for i in range(150, 191))


def test_toxicity_on_texts_it_was_not_trained_on(spark):
    # made-up texts; the insults stand for what marks a toxic text
    draw = random.Random(2)
    word = lambda: "".join(draw.choices("abcdefghij", k=draw.randint(2, 5)))
    rows = []
    for i in range(600):
        words = [word() for _ in range(40)]
        if toxic := int(i % 4 == 0):
            words[5], words[20] = draw.choice(["idiot", "moron"]), draw.choice(["loser,", "SCUM"])
        rows.append((i, " ".join(words), toxic))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(labelled.filter("doc_id < 450"))
    assert "idiot" in model.narrow
    found = toxicity.score_toxicity(labelled.filter("doc_id >= 450").drop("toxic"), model).collect()
    assert np.mean([(r.score >= 0.3) == (r.doc_id % 4 == 0) for r in found]) > 0.95


def test_empty_tables_give_empty_results(spark, workdir):
    empty = documents(spark, [])
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert pieces.encode_texts(empty, path).count() == 0
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert repetition.repetition_rules(empty).count() == 0
    assert quality_model.score_quality(empty, quality_model.train_quality_model(empty)).count() == 0
    assert mixing.plan_mixture(spark.createDataFrame([], "doc_id long, source string, size long")).count() == 0
    vectors = top_k.integer_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert top_k.top_k(vectors, vectors).count() == 0
