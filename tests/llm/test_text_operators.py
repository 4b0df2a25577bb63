"""Text operators against plain versions, on small texts made up for the tests."""

import base64
import hashlib
import io
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from keelson.llm import (
    line_dedup,
    lm_scoring,
    mixing,
    quality,
    secrets,
    simhash,
    substring_dedup,
    url_filters,
    warc,
)
from keelson.llm.common import Steps

WORDS = ["ta", "ko", "mira", "selen", "övik", "dor", "ante", "lumo", "brask", "fi", "horn", "quil"]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


def corpus():
    """Copies, near copies, shared passages, an empty text, a null, one word, a long text."""
    texts = [prose(i, 60 + 7 * i) for i in range(12)]
    texts += [texts[0], texts[1].replace("ta", "to", 1), texts[2] + "\n" + texts[3], "", None, "word", " \n\t ",
              texts[4][100:400] + "\n" + prose(99, 30), prose(100, 6000), "A" * 300, "x" + "A" * 200,
              "\0" * 120 + "b", "c" + "\0" * 90]
    return list(enumerate(texts, start=5))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash") for i, text in corpus()]
    return spark.createDataFrame(rows, "doc_id long, text string, fp string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id < 0")


def test_fingerprints_and_components(docs, empty):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: plain(text) for i, text in corpus()}
    least = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    least[a] = least[b] = min(least[a], least[b])
    found = {r.doc_id: (r.fp % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (prints[i], least[i]) for i in prints}
    assert simhash.near_duplicates(empty).count() == 0


def test_links_of_large_groups_are_cut_again(spark, monkeypatch):
    rng = random.Random(3)
    values = {0}
    while len(values) < 400:
        value = rng.choice(sorted(values)) if rng.random() < 0.8 else rng.getrandbits(64)
        for _ in range(rng.randint(1, 3)):
            value ^= 1 << rng.randrange(64)
        values.add(value)
    signed = [(v - (v >> 63 << 64),) for v in values]
    frame = spark.createDataFrame(signed, "fp long")
    probes = simhash.map_arrays(frame, simhash._halves, "key long, fp long")
    found = simhash._lookup(probes, 3, 2).cache()
    assert found.where("open").count() > 0
    finer = simhash.map_arrays(found.where("open").select("a", "b"), simhash._quarters, "key long, fp long")
    edges = found.where("not open").union(simhash._lookup(finer, 3, None)).select("a", "b")
    roots = {r.node: r.root for r in simhash.connected_components(edges).collect()}
    root = {v: v for (v,) in signed}
    for _ in range(30):
        for (a,) in signed:
            for (b,) in signed:
                if ((a ^ b) % 2**64).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    assert {v: roots.get(v, v) for (v,) in signed} == root


def stitched(seed):
    """Texts made of overlapping cuts of one long text, so that repeated passages start and end everywhere."""
    rng = random.Random(seed)
    source = prose(seed, 400)
    texts = []
    for _ in range(60):
        cuts = [rng.randrange(len(source) - 150) for _ in range(12)]
        texts.append("".join(source[at:at + rng.randrange(20, 150)] for at in cuts))
    return list(enumerate(texts))


def test_a_staged_step_is_deleted_once_the_next_is_written(spark):
    steps, paths = Steps(spark), []
    rows = spark.range(3)
    for name in ("first", "second"):
        rows = steps.staged(rows, name)
        paths.append(re.sub("^file:/*", "/", steps.path))
    assert [os.path.exists(path) for path in paths] == [False, True]
    assert rows.count() == 3


@pytest.mark.parametrize(("rows", "partitions"), [(corpus(), 3), (corpus(), 1), (stitched(1), 4), (stitched(2), 1)])
def test_repeated_passages_are_removed_exactly(spark, rows, partitions):
    texts = {i: (text or "").encode() for i, text in rows}
    first = {}
    for i in sorted(texts):
        for at in range(len(texts[i]) - 49):
            first.setdefault(texts[i][at:at + 50], i)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
    found = substring_dedup.remove_repeats(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        text = texts[row.doc_id]
        gone = set()
        for at in range(len(text) - 49):
            if first[text[at:at + 50]] < row.doc_id:
                gone.update(range(at, at + 50))
        assert bytes(row.kept) == bytes(b for at, b in enumerate(text) if at not in gone)
        assert {at for span in row.spans for at in range(span.start, span.end)} == gone


def test_documents_without_an_id_come_back_whole(spark):
    text = prose(1, 40)
    docs = spark.createDataFrame([(1, text), (2, text), (None, text), (None, None)], "doc_id long, text string")
    found = [(r.doc_id, bytes(r.kept).decode(), r.n_removed) for r in substring_dedup.remove_repeats(docs).collect()]
    assert sorted(found, key=str) == sorted([(1, text, 0), (2, "", len(text.encode())), (None, text, 0), (None, "", 0)], key=str)


def test_no_passages_in_an_empty_table(empty):
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_merge_of_sorted_runs():
    rng = random.Random(1)
    runs = [sorted({bytes(rng.choice(b"ab") for _ in range(50)): i for _ in range(40)}.items()) for i in range(5)]
    coded = [substring_dedup.read_run(substring_dedup.front_code(
        np.array([string + b"\1" for string, _ in run], substring_dedup.STRING), np.array([i for _, i in run])))
        for run in runs]
    places = [0] * 5
    merged = []
    for _, run, _ in substring_dedup.merge_runs(coded):
        merged.append(runs[run][places[run]][0])
        places[run] += 1
    assert merged == sorted(string for run in runs for string, _ in run)


def test_merge_tells_strings_that_a_smaller_id_holds():
    def run(*pairs):
        return (np.array([letter * 50 + b"\1" for letter, _ in pairs], substring_dedup.STRING), np.array([i for _, i in pairs]))

    merged = substring_dedup.merge_runs([run((b"a", 5), (b"c", 2)), run((b"b", 1), (b"c", 3)), run((b"a", 4))])
    assert {(int(run), int(place)) for later, run, place in merged if later} == {(0, 0), (1, 1)}


def test_anchors_spread_over_the_hash_range():
    anchors, _ = substring_dedup.string_anchors(np.frombuffer(prose(1, 3000).encode(), np.uint8))
    parts = np.bincount((np.unique(anchors) >> np.uint64(61)).astype(int), minlength=8)
    assert parts.max() < 2 * parts.mean()


def later_lines(rows):
    """Places of lines with the words of an earlier line, or 0.8 of its runs of five words, pair by pair."""
    seen, found = [], set()
    for doc, text in sorted(row for row in rows if row[0] is not None and row[1]):
        for at, line in enumerate(text.split("\n")):
            words = tuple(line.split())
            if words:
                own = {words[i:i + 5] for i in range(len(words) - 4)}
                if any(words == other or own and len(own & runs) >= 0.8 * len(own | runs) for other, runs in seen):
                    found.add((doc, at))
                seen.append((words, own))
    return found


def test_similar_lines(spark, empty):
    lines = [prose(i, 20) for i in range(8)]
    near = lines[0].rsplit(" ", 1)[0] + " changed"
    rows = [(1, "\n".join(lines[:4])), (2, "\n".join([near, "short line", lines[5]])), (3, f"short  line\n{lines[5]}\nlast\n"),
            (4, None), (5, ""), (None, lines[1])]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lines", F.lit("clash"))
    assert {(r.doc, r.line) for r in line_dedup.duplicate_lines(frame).collect()} == later_lines(rows) == {(2, 0), (3, 0), (3, 1)}
    cleaned = {r.doc_id: r.text for r in line_dedup.drop_duplicate_lines(frame).collect()}
    assert cleaned[3] == "last\n" and cleaned[4] is None and cleaned[5] == "" and cleaned[None] == lines[1]
    assert line_dedup.duplicate_lines(empty).count() == 0


def test_similar_lines_among_many_with_a_frequent_run(spark):
    rng, common = random.Random(3), "one run of words that very many lines hold"
    lines = [prose(i, rng.randint(1, 60)) for i in range(300)]
    for i in range(700):
        words = lines[rng.randrange(300 + i)].split()
        for _ in range(rng.choice([0, 1, 1, 2, 4])):
            words[rng.randrange(len(words))] = f"w{i}"
        lines.append(" ".join(words) if i % 3 else " ".join(words[:20] + [common] + words[20:]))
    rng.shuffle(lines)
    rows = [(i, "\n".join(lines[10 * i:10 * i + 10])) for i in range(100)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    found = [(r.doc, r.line) for r in line_dedup.duplicate_lines(frame).collect()]
    assert set(found) == later_lines(rows)
    # The comparison is not an empty one.
    assert len(found) > 100


def test_lines_that_differ_in_white_space_or_repeat_their_runs(spark):
    again = "one two three four five six " * 6
    rows = [(1, f"a b c\n{again}\n \n"), (2, "a\tb\x0b\fc\r\n\n" + again + "seven"), (3, " a b  c\nab c\n" + again.replace("six", "ten"))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc, r.line) for r in line_dedup.duplicate_lines(frame).collect()} == later_lines(rows) == {(2, 0), (2, 2), (3, 0)}


def plan_of(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_similar_lines_are_found_without_python_on_executors(spark):
    docs = spark.range(4).select(F.col("id").alias("doc_id"), F.lit("one two three four five six\nlast").alias("text"))
    lines = docs.select(F.col("doc_id").alias("doc"), F.lit(0).alias("line"))
    for frame in (line_dedup.describe_lines(docs, "doc_id", "text"), line_dedup.token_sets(docs, lines, "doc_id", "text"),
                  line_dedup.duplicate_lines(docs)):
        assert not re.search("Python|Pandas|Arrow", plan_of(frame))


def test_similar_lines_are_removed_without_python_on_executors(spark):
    docs = spark.range(4).select(F.col("id").alias("doc_id"), F.lit("one two three four five six\nlast").alias("text"))
    assert not re.search("Python|Pandas|Arrow", plan_of(line_dedup.drop_duplicate_lines(docs)))


def test_lines_with_equal_short_hashes_stay(spark):
    words = spark.range(400_000).select(F.concat(F.lit("w"), "id").alias("word"))
    pairs = words.groupBy(F.hash("word")).agg(F.sort_array(F.collect_list("word")).alias("same")).where(F.size("same") > 1)
    rows = [(i, f"one two three four {word}") for i, word in enumerate(word for row in pairs.collect() for word in row["same"])]
    assert rows and line_dedup.duplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0


def test_archives_round_trip(spark, tmp_path):
    pages = [(3, "http://a/x y", "<p>ä</p>"), (1, "http://a/", "<p>ä</p>"), (2, None, None), (4, "u", "z" * 90000)]
    pages += [(i, "u", prose(i, 300)) for i in range(10, 60)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = warc.write_archives(frame, f"{tmp_path}/archive", "2024-01-01T00:00:00Z")
    rows = {r.record_id: r for r in warc.read_archives(files, range_bytes=700).collect()}
    assert len(rows) == len(pages)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        row = rows[page_id]
        assert (row.payload_bytes, row.payload_digest) == (
            len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (row.record_type, row.refers_to) == (("revisit", 1) if page_id == 3 else ("response", None))
        assert page_id == 3 or bytes(row.payload) == payload


def test_damaged_member_is_skipped():
    good = [warc.encode_record(i, "u", prose(i, 50).encode(), None, "2024-01-01T00:00:00Z") for i in range(3)]
    data = good[0] + good[1][:60] + b"\x1f\x8b\x08junk" + good[2]
    found = [warc.decode_record(record)[0] for record in warc.records_in(io.BytesIO(data), 0, len(data))]
    assert found == [0, 2]


def test_text_signals():
    text = "a b c a b c\n# x|\n\na b c a b c\n  "
    words = text.encode().split()
    assert quality.signals(text.encode(), words, quality.word_hashes(words)) == (14, 15, 2, 1, 12)
    assert quality.signals(b"", [], quality.word_hashes([])) == (0, 0, 0, 0, 0)


def test_classifier_on_held_out_rows(spark):
    rows = [(i, prose(i, 80) if i % 2 else " ".join(f"{w}{w}###" for w in prose(i, 80).split()), i % 2, 0) for i in range(240)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    models = quality.train(frame.select("doc_id", "text"), frame.where("doc_id < 160").drop("text"))
    judged = quality.judge(frame.where("doc_id >= 160"), models).collect()
    assert np.mean([row.kept == bool(row.doc_id % 2) for row in judged]) > 0.95
    assert quality.keep_good(frame, models).columns == frame.columns


def test_words_of_few_rows_tell_classes_apart():
    """The insults are made up for the test; each stands in under one row of a hundred."""
    rng = random.Random(4)
    insults = [f"zz{a}{b}" for a in WORDS[:6] for b in WORDS[:6]]
    texts = [" ".join([prose(i, 80), *(rng.sample(insults, 3) if i % 10 == 0 else [])]).encode() for i in range(1500)]
    labels = np.array([i % 10 == 0 for i in range(1500)], float)
    hashes = [quality.word_hashes(text.split()) for text in texts]
    order = np.random.default_rng(1).permutation(1500)
    model = quality.fit([quality.features(texts[i], hashes[i]) for i in order[:1200]], labels[order[:1200]])
    found = np.array([model.probability(texts[i], quality.word_slots(hashes[i])) > quality.MAX_TOXIC for i in order[1200:]])
    toxic = labels[order[1200:]] == 1
    assert found[toxic].mean() > 0.8 and found[~toxic].mean() < 0.05


def test_budgets_go_to_siblings_first():
    tokens = {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 100}
    found = mixing.leaf_budgets(tokens, {("a",): 0.5, ("b",): 0.5}, 100, max_epochs=1)
    assert found == pytest.approx({("a", "x"): 10, ("a", "y"): 40, ("b", "z"): 50})
    found = mixing.leaf_budgets(tokens, {("a",): 0.9, ("b",): 0.1}, 200, max_epochs=1)
    assert found == pytest.approx({("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 90})


def test_mix_fills_leaf_budgets(spark, empty):
    rows = [(i, prose(i, 5 + i % 9), "en" if i % 3 else None) for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    mixed = mixing.mix(frame, {"lang": F.col("lang")}, {("unknown",): 0.6, ("en",): 0.4}, 3000)
    sums = {r.lang: r.n for r in mixed.groupBy("lang").agg(F.sum("n_tokens").alias("n")).collect()}
    assert 1785 <= sums["unknown"] <= 1800 and 1185 <= sums["en"] <= 1200
    assert mixed.groupBy("doc_id", "epoch").count().where("count > 1").count() == 0
    assert mixing.mix(empty, {"fp": F.col("fp")}, {}).count() == 0


def test_scores_prefer_target_text(spark, docs):
    rows = [(i, prose(i, 60) if i % 2 else prose(i, 60)[::-1]) for i in range(60)] + [(60, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    scored = lm_scoring.score(frame, frame.where("doc_id % 2 = 1 and doc_id < 40").select("doc_id")).collect()
    by_id = {r.doc_id: r.score for r in scored}
    assert by_id.pop(60) is None
    assert min(s for i, s in by_id.items() if i % 2) > max(s for i, s in by_id.items() if not i % 2)


def test_scores_count_every_word_and_pair(spark):
    """Against a plain version, and on texts that differ only in words far down the frequency list."""
    rng = random.Random(5)
    common = [f"w{i}" for i in range(1500)]
    rare = [[f"{side}{i}" for i in range(300)] for side in "ab"]
    rows = [(i, " ".join(word for _ in range(150) for word in (*rng.choices(common, k=3), rng.choice(rare[i % 2]))))
            for i in range(60)] + [(60, None), (61, "alone")]
    targets = {i for i in range(0, 40, 2)}
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in lm_scoring.score(frame, frame.where(F.col("doc_id").isin(*targets)).select("doc_id")).collect()}
    assert min(found[i].score for i in range(0, 60, 2)) > max(found[i].score for i in range(1, 60, 2))

    def grams(ids):
        words, pairs, before = Counter(), Counter(), Counter()
        for i in ids:
            text = (rows[i][1] or "").split()
            words.update(text)
            pairs.update(zip(["", *text], text))
            before.update(["", *text][:-1])
        return words, pairs, before

    def loss(i, ids):
        text = rows[i][1].split()
        words, pairs, before = grams(set(ids) - {i})
        others = grams(set(range(62)) - {i})[0]
        n_types, all_types = len(grams(ids)[0]), len(grams(range(62))[0])
        total = 0.0
        for a, b in zip(["", *text], text):
            corpus = (others[b] + 1) / (grams_all + all_types)
            prior = (words[b] + n_types * corpus) / (sum(words.values()) + n_types)
            total -= math.log((pairs[a, b] + 200 * prior) / (before[a] + 200))
        return total / len(text)

    grams_all = sum(grams(range(62))[0].values())
    for i in (0, 1, 41, 61):
        assert (found[i].target_loss, found[i].background_loss) == pytest.approx((loss(i, targets), loss(i, range(62))))


def test_lists_apply_as_of_the_fetch_day(spark):
    entries = [("example.com", "block", "2024-02-01"), ("example.com", "remove", "2024-03-01"),
               ("ok.example.com", "allow", "2024-01-01"), ("example.com/en", "block", "2024-01-01"), (None, "block", "2024-01-01"),
               ("deep.org/a/B/", "block", "2024-01-01"), ("deep.org/a/b/c", "allow", "2024-01-01")]
    captures = [("http://a.example.com/", "2024-01-31", True), ("http://a.example.com:80/", "2024-02-01", False),
                ("http://ok.example.com/x", "2024-02-02", True), ("http://EXAMPLE.com./en/1", "2024-03-05", False),
                ("http://a.example.com/", "2024-03-01", True), ("http://notexample.com/", "2024-02-02", True),
                (None, "2024-02-02", True), ("http://a.example.com/", None, True), ("junk", "2024-02-02", True),
                ("http://deep.org/a", "2024-02-02", True), ("http://deep.org/a/b", "2024-02-02", False),
                ("http://www.deep.org/A/b/?q=/c", "2024-02-02", False), ("http://deep.org/a/b/x/y", "2024-02-02", False),
                ("http://deep.org/a/b/c/d", "2024-02-02", True), ("http://deep.org/a/bc", "2024-02-02", True)]
    frame = spark.createDataFrame(captures, "url string, fetched_at string, expected boolean").withColumn(
        "fetched_at", F.to_timestamp("fetched_at")).withColumn("host", F.lit("clash"))
    found = url_filters.filter_urls(frame, spark.createDataFrame(entries, "pattern string, action string, listed_on string"))
    assert [r for r in found.collect() if r.url_verdict.allowed != r.expected] == []
    assert found.count() == len(captures)


def test_secrets_match_whole_text_patterns():
    """Credentials here are made up for the test."""
    body = "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"
    value, digits = zlib.crc32(body.encode()), ""
    while value:
        value, digit = divmod(value, 62)
        digits = secrets.BASE62[digit] + digits
    token = f"ghp_{body}{digits.rjust(6, '0')}"
    text = (f"é PassWord = 'hunter22' api_key:x token: token=abcdef secretsecret=\"zzzzzzz {token} "
            f"AKIA{'Q' * 16} AKIA12 {'0a' * 12} {'0a' * 11} ghp_{body}000000")
    assign = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    expected = [(*m.span(), "assign") for m in assign.finditer(text) if len(m[2]) >= 6]
    expected += [(*m.span(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    expected += [(*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    expected.append((text.index(token), text.index(token) + 40, "checked"))
    assert secrets.find_secrets(text) == sorted(expected)
    assert secrets.find_secrets("") == []


def test_training_takes_little_memory_beyond_its_rows():
    rng = np.random.default_rng(1)
    rows = [(np.sort(rng.choice(1 << 18, 4000, replace=False)).astype(np.int32), np.ones(4000, np.float16)) for _ in range(1200)]
    tracemalloc.start()
    quality.fit(rows, np.arange(1200) % 2.0, rounds=2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 24 * 4000 * 1200
