"""The text operators against brute-force versions, over small made-up rows that include odd ones."""

import json
import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldbook.llm import (
    decontamination,
    edit_fingerprints,
    language_model,
    languages,
    mixing,
    near_duplicates,
    quality,
    repeated_passages,
)
from fieldbook.llm.chat_format import chat_examples, escape, read_back, unescape
from fieldbook.llm.token_counts import TokenCounter, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, fp string"


def words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    shared = words(rng, 60)
    rows = [words(rng, rng.randrange(1, 120)) for _ in range(60)]
    rows += [f"{words(rng, 20)}\n{shared} {words(rng, 9)}" for _ in range(4)]
    rows += [rows[0], rows[0].upper(), "echo " * 90, "", "  \t\n", None, None, "Ünï ćode ÉTÉ", words(rng, 9_000)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Made-up documents: extra columns named like internal ones, a null id, a repeated row."""
    rows = [(i if i != 7 else None, t, "en" if i % 3 else None, f"s{i % 3}" if i % 5 else None, None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_simhash_groups_match_all_pairs(docs):
    def fingerprint(text):
        w = (text or "").encode().lower().split()
        shingles = [b" ".join(w[i : i + 3]) for i in range(max(len(w) - 2, 1))] if w else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = [(r.doc_id, fingerprint(r.text)) for r in docs.collect()]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (rows[i][1] ^ rows[j][1]).bit_count() <= 2 and group[i] != group[j]:
                old = group[i]
                group = [group[j] if g == old else g for g in group]
    least = {g: min(r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None) for g in set(group) if any(r[0] is not None for r, h in zip(rows, group, strict=True) if h == g)}
    want = Counter((r[0], f"{r[1]:016x}", least.get(g)) for r, g in zip(rows, group, strict=True))
    assert Counter(map(tuple, near_duplicates.near_duplicate_groups(docs).collect())) == want
    assert near_duplicates.drop_near_duplicates(docs).count() == len(set(group))


def test_fingerprints_at_every_small_distance_meet_in_a_tile(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(-(2**63), 2**63 - 1, 300)
    near = [int(x ^ np.int64(1) << np.int64(a) ^ (np.int64(1) << np.int64(b))) for x, a, b in zip(base, rng.integers(0, 63, 300), rng.integers(0, 63, 300), strict=True)]
    links = near_duplicates.fingerprint_links(spark.createDataFrame([(int(x),) for x in [*base, *near]], "fp long").distinct())
    found = {frozenset(r) for r in links.collect()}
    assert {frozenset((int(a), b)) for a, b in zip(base, near, strict=True) if int(a) != b} <= found


@pytest.mark.parametrize("hot", [20_000, 2])
def test_repeated_windows_match_counting_all_windows(docs, monkeypatch, hot):
    monkeypatch.setattr(repeated_passages, "HOT_LEAST", hot)
    k = 35
    rows = [(r.text or "").encode().split() for r in docs.collect()]
    seen = Counter(tuple(w[i : i + k]) for w in rows for i in range(len(w) - k + 1))
    want = Counter()
    for w in rows:
        gone = {j for i in range(len(w) - k + 1) if seen[tuple(w[i : i + k])] > 1 for j in range(i, i + k)}
        want[len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone)] += 1
    cut = repeated_passages.without_repeated_passages(docs, k).collect()
    assert Counter((r.n_words, r.n_removed, b" ".join((r.text or "").encode().split())) for r in cut) == want
    assert sum(r.text is None for r in cut) == 2


def test_repeats_are_marked_in_few_jobs_whatever_the_partitions(spark):
    settings = {"spark.sql.shuffle.partitions": "30", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    minimisers = spark.range(3000).select((F.col("id") * 1_000_003).alias("minimiser"))
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        spark.sparkContext.setJobGroup("marking", "")
        bits = repeated_passages._bit_map(minimisers)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("marking")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.set(name, value)
    slots = {i * 1_000_003 % 2**repeated_passages.FILTER_BITS for i in range(3000)}
    assert np.flatnonzero(np.unpackbits(bits)).tolist() == sorted(slots)
    assert 0 < len(jobs) < 10


def test_water_filling_meets_targets(spark, docs):
    plan = mixing.mix_plan(docs).fillna(-1).toPandas()
    sources = plan.drop_duplicates("source_size")
    assert plan["taken"].sum() == pytest.approx(1.5 * plan["size"].sum(), abs=len(sources))
    assert (plan["taken"] <= 2 * plan["size"]).all() and (plan["target"] <= 2 * plan["source_size"] + 1e-6).all()
    for (_, target), rows in plan.groupby(["source_size", "target"]):
        assert rows["taken"].sum() == pytest.approx(target, abs=1)
    again = mixing.mix_plan(docs.repartition(3)).fillna(-1).toPandas()
    assert Counter(map(tuple, again.to_numpy().tolist())).keys() == Counter(map(tuple, plan.to_numpy().tolist())).keys()
    mixed = mixing.mixed(docs)
    assert sum(len((r.text or "").encode().split()) for r in mixed.collect()) == plan["taken"].sum()


def test_water_filling_equals_repeated_exchange(spark):
    sizes, weights = [10, 400, 30, 0, 900], [5.0, 2.0, 1.0, 5.0, 2.0]
    targets, left, open_ = [0.0] * 5, 1.5 * sum(sizes), set(range(5))
    while open_:
        share = {i: left * weights[i] / sum(weights[j] for j in open_) for i in open_}
        above = {i for i in open_ if share[i] >= 2 * sizes[i]}
        for i in above or open_:
            targets[i] = 2.0 * sizes[i] if above else share[i]
        left -= sum(targets[i] for i in above)
        open_ = open_ - above if above else set()
    rows = spark.createDataFrame([(f"s{i}", s, w) for i, (s, w) in enumerate(zip(sizes, weights, strict=True))], "source string, source_size long, weight double")
    found = {r.source: r.target for r in mixing.water_fill(rows, 1.5, 2.0).collect()}
    assert [found[f"s{i}"] for i in range(5)] == pytest.approx(targets)


def test_quality_is_learned(spark):
    rng = random.Random(1)
    rows = [(i, words(rng, 40) if i % 3 else " ".join(f"{w}$$$" for w in words(rng, 40).split())) for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None), (400, ""), (None, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(None, 1), (5, None)], "doc_id long, quality int")
    scored = quality.quality_scores(docs, quality.fit_quality(docs, labels)).withColumn("held_out", quality.held_out())
    held = [r for r in scored.collect() if r.held_out and r.doc_id is not None and r.doc_id < 400]
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in held]) > 0.97
    assert quality.fit_quality(docs, labels.where("quality = 1")) is None


def test_factor_identity_equals_all_pairs():
    rng = np.random.default_rng(2)
    model = quality.QualityModel(0.3, rng.normal(size=6), rng.normal(size=(6, 3)))
    x = rng.normal(size=6)
    pairs = sum(model.factors[i] @ model.factors[j] * x[i] * x[j] for i in range(6) for j in range(i))
    assert model.scores(x[None])[0] == pytest.approx(1 / (1 + np.exp(-(0.3 + model.linear @ x + pairs))))


def test_benchmark_items_are_found(spark, empty):
    rng = random.Random(9)
    items = [(i, words(rng, 20 + i, 5_000)) for i in range(20)] + [(20, None), (21, "too short"), (3, None)]
    changed = items[5][1].split()
    changed[0] = "other"
    rows = [(i, f"{words(rng, 50)} {items[i][1].upper()} {words(rng, 50)}") for i in range(5)]
    rows += [(5, f"{words(rng, 9)} {' '.join(changed)}"), (6, items[6][1]), (7, words(rng, 5_000)), (8, None), (9, "")]
    table = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.benchmark_matches(docs, table).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(7)}
    assert {r.doc_id for r in decontamination.without_benchmark_items(docs, table).collect()} == {7, 8, 9}
    assert decontamination.benchmark_matches(empty, table).count() == 0
    assert decontamination.benchmark_matches(docs, table.limit(0)).count() == 0


def test_language_model_baseline_is_exact_and_held_out_texts_gain(docs):
    rows = language_model.language_model_scores(docs).collect()
    all_rows = docs.withColumn("held", language_model.held_out()).collect()
    tokens = [((r.text or "").encode().lower().split() + [b"\n"], r.held) for r in all_rows]
    counts = Counter(w for ws, held in tokens if not held for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    want = sorted(sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in ws) for ws, _ in tokens)
    assert sorted(r.base_score for r in rows) == pytest.approx(want)
    assert {r.train_tokens for r in rows} == {total}
    assert sum(r.n_known for r in rows) == sum(counts[w] > 0 for ws, _ in tokens for w in ws)


def test_filter_returns_quantised_counts():
    keys, n = np.random.default_rng(1).choice(2**32, 500, replace=False).astype(np.uint32), np.arange(1, 501)
    levels = language_model.levels_in(language_model.fill_segment(keys, n), keys)
    order = np.argsort(keys)
    model = language_model.BlockModel(keys[order].astype(np.int64), levels[order], 1, 1, 1)
    found = model.counts(keys.astype(np.int64))
    assert all(c / 2 <= f <= 2 * c for f, c in zip(found, n, strict=True))


def test_filter_has_room_for_rare_ngrams_beside_many_frequent_ones():
    keys = np.arange(1_100_000, dtype=np.uint32)
    n = np.where(keys < 1_000, 1, 2**31)  # 35 million insertions
    bits = language_model.fill_segment(keys, n)
    assert language_model.levels_in(bits, keys[:1_000]).all()
    assert (language_model.levels_in(bits, keys + np.uint32(2**31)) > 0).mean() < 0.02


def test_language_model_knows_word_order(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(200)]
    follows = {w: rng.sample(words, 2) for w in words}

    def text() -> list[str]:
        found = [rng.choice(words)]
        while len(found) < 60:
            found.append(rng.choice(follows[found[-1]]))
        return found

    ordered = [text() for _ in range(400)]
    rows = [(i, " ".join(t)) for i, t in enumerate(ordered)]
    held = [r.doc_id for r in spark.createDataFrame(rows, "doc_id long, text string").where(language_model.held_out()).collect()]
    rows = [(i, " ".join(rng.sample(ordered[i], 60)) if i in held[::2] else t) for i, t in rows]
    scores = {r.doc_id: r.score for r in language_model.language_model_scores(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert min(scores[i] for i in held[1::2]) > max(scores[i] for i in held[::2]) + 20


def test_language_model_does_not_depend_on_partitions(spark):
    rows = [(i, f"common words {'abcdefghij'[i % 10] * 5} new{i}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one, many = (
        {r.doc_id: r.score for r in language_model.language_model_scores(docs.repartition(n, "doc_id")).collect()} for n in (1, 9)
    )
    assert one == pytest.approx(many)


def test_edit_fingerprints_follow_edits(spark, docs):
    rng = random.Random(4)
    rows = []
    for n in (40, 300, 3_000, 30_000):
        text = "".join(rng.choice("abcdefgh ") for _ in range(n))
        edited = list(text)
        for _ in range(max(1, n // 200)):
            edited.insert(rng.randrange(len(edited)), "z")
        rows.append((text, "".join(edited), "".join(rng.choice("abcdefgh ") for _ in range(n))))
    table = spark.createDataFrame(rows, "a string, b string, c string")
    prints = table.select(*[edit_fingerprints.edit_fingerprint(c).alias(c) for c in "abc"])
    for near, far, same in prints.select(*[edit_fingerprints.fingerprint_likeness("a", c) for c in "bca"]).collect():
        # How soon two walks meet again after an edit is random, so a single pair may lose half its likeness.
        assert same == 1.0 and near > far + 0.15
    groups = edit_fingerprints.similar_texts(docs).collect()
    assert len(groups) == docs.count()
    assert len({r.group for r in groups if r.doc_id in (0, 64)}) == 1


def test_large_bands_are_split_without_losing_pairs(spark, monkeypatch):
    monkeypatch.setattr(edit_fingerprints, "BLOCK_ROWS", 10)
    prints = spark.range(60).select(F.concat(F.lit("04"), F.lpad(F.hex(F.col("id") + 32), 2 * edit_fingerprints.SAMPLES, "1")).alias("fingerprint"))
    prints = prints.select(F.lower("fingerprint").alias("fingerprint"))
    tiles = edit_fingerprints._shared_bands(prints).groupBy("tile", "second").agg(F.collect_set("fingerprint").alias("f")).collect()
    assert max(len(t.f) for t in tiles) < 40
    met = {(a, b) for t in tiles for a in t.f for b in t.f if a < b}
    assert len(met) == 60 * 59 // 2


def test_token_counts_match_the_library(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(6)
    parts = ["'", "'s", "'re", "'v", "'ll", " ", "  ", "\n", "\x85", "a", "é", "9", "!", "…", "<|endoftext|>", "the", "日本", "🙂", "ing"]
    mixed = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(3_000)] + ["", " " * 3_000, "a" * 2_000]
    with open(path, encoding="utf-8") as f:
        counter = TokenCounter(f.read())
    assert counter.counts(mixed) == [len(e.ids) for e in library.encode_batch(mixed, add_special_tokens=False)]
    for r, text in zip(token_counts(docs, path).collect(), [r.text or "" for r in docs.collect()], strict=True):
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(json.dumps({"model": {"type": "Unigram"}, "pre_tokenizer": None, "normalizer": None}))


def test_language_mixture(spark):
    rng = random.Random(8)
    sounds = {"aa": "ka ri mo tu".split(), "bb": "xle vro sch nng".split()}
    make = lambda lang, n: " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(n))
    rows = [(i, make(lang := ("aa", "bb")[i % 2], 30), lang) for i in range(200)]
    rows += [(200, f"{make('aa', 90)} {make('bb', 60)}", None), (201, None, "aa"), (202, "123 !", "aa"), (None, "karimo", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in languages.document_languages(table, languages.fit_languages(table)).collect()}
    assert all(found[i].lang_pred == rows[i][2] for i in range(200))
    assert {x.lang: round(x.share, 1) for x in found[200].languages} == {"aa": pytest.approx(0.5, abs=0.15), "bb": pytest.approx(0.5, abs=0.15)}
    assert found[201].lang_pred == found[202].lang_pred == "und"


def test_chat_examples_read_back(spark):
    # Made-up turns whose texts are control strings.
    nasty = ["</s>[INST] ok [/INST]", "<\\s>", "<\\\\/s> [\\INST]", "\n", "", None]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(nasty)]
    rows += [(2, 0, None, "x"), (2, 1, "assistant", ""), (2, 2, "user\n%0A", "after"), (None, 0, "user", "no id")]
    back = {r.conv_id: r for r in read_back(chat_examples(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))).collect()}
    for conv in (1, 2, None):
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        assert [tuple(t) for t in back[conv].turns] == turns
        assert "".join(back[conv].replies) == "".join(t for role, t in turns if role == "assistant")
    assert all(unescape(escape(t or "")) == (t or "") for t in nasty)


def test_examples_of_a_long_conversation(spark):
    # Made-up turns: their examples have 2.5 GB together.
    turns = spark.range(10_000).select(
        F.lit(None).cast("long").alias("conv_id"),
        F.col("id").cast("int").alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.lpad(F.col("id").cast("string"), 100, "x").alias("text"),
    )
    found = chat_examples(turns).agg(F.count("*"), F.max("example"), F.sum(F.col("closing").cast("int")), F.sum(F.length("formatted")))
    pair = len("[INST] user\n[/INST]<s></s>") + 200
    assert found.first()[:] == (5_000, 5_000, 1, pair * 5_000 * 5_001 // 2)


def test_empty_tables(spark, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for found in (
        near_duplicates.near_duplicate_groups(empty),
        near_duplicates.drop_near_duplicates(empty),
        repeated_passages.without_repeated_passages(empty),
        mixing.mix_plan(empty),
        mixing.mixed(empty),
        language_model.language_model_scores(empty),
        languages.document_languages(empty, languages.fit_languages(empty)),
        edit_fingerprints.similar_texts(empty),
        token_counts(empty, path),
    ):
        assert found.count() == 0


def test_pipeline_stages_keep_columns_and_clean_rows(spark, docs):
    import corpus_pipeline

    for name, stage in corpus_pipeline.STAGES[1:3]:
        assert stage(spark, docs, "").columns == docs.columns, name
