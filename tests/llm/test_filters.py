"""Operators that score, clean or drop documents, on small made-up texts."""

import random

import pytest

from shelfscope.llm import decontamination, lines, quality, toxicity

WORDS = [a + b + c for a in ("ba", "ke", "lo", "mi") for b in ("ra", "ne", "to", "su") for c in ("n", "l", "s", "")]
LONG = "salo mira nelo " * 30000


def sentence(rng, count=30):
    return " ".join(rng.choice(WORDS) for _ in range(count))


def test_quality_on_held_out_documents(spark):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(400):
        good = rng.random() < 0.7
        text = sentence(rng) if good else rng.choice([sentence(rng).upper() + "!!", " ".join([rng.choice(WORDS)] * 30)])
        rows.append((i, text, "en", f"host{i % 4}", "kept"))
        labels.append((i, int(good), 0))
    rows += [(1000, None, None, None, ""), (1001, "", "en", "new", ""), (1002, LONG, "en", "host1", None), (None, rows[0][1], "en", "host1", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, rate string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    scored = quality.with_quality(docs, known.where("doc_id % 2 = 0"))
    assert scored.columns == [*docs.columns, "quality_score"]
    found = {r.doc_id: r.quality_score for r in scored.collect()}
    assert len(found) == len(rows) and all(0 <= s <= 1 for s in found.values())
    right = [(found[i] >= 0.5) == bool(good) for i, good, _ in labels if i % 2]
    assert sum(right) >= 0.98 * len(right)
    alike = quality.with_quality(docs, known.where("doc_id < 0")).select("quality_score").distinct().collect()
    assert [round(r[0], 6) for r in alike] == [0.5]
    assert quality.with_quality(docs.limit(0), known).count() == 0


def test_sites_are_drawn_towards_what_is_above_them(spark):
    rows = [("good", "a", 0.95)] * 200 + [("bad", "a", 0.1)] * 200 + [("bad", "b", 1.0)] + [("new", "a", 0.0)]
    found = {(r.host, r.path): r.rate for r in quality.site_rates(
        spark.createDataFrame(rows, "host string, path string, p double")).collect()}
    assert found["good", "a"] > 0.9 and found["bad", "a"] < 0.15
    assert found["bad", "a"] < found["bad", "b"] < 0.9
    assert 0 < found["new", "a"] < found["good", "a"]


def test_boilerplate_lines_equal_plain_version(spark):
    rng = random.Random(4)
    menu, rows = ["Home | About", "  All rights reserved \r", "Next page"], []
    for i in range(120):
        host = f"h{i % 3}" if i % 40 else None
        text = [sentence(rng, 5) for _ in range(3)] + [m for k, m in enumerate(menu) if rng.random() < 0.4 * k]
        rng.shuffle(text)
        rows.append((i, "\n".join(text), host, 7, "x"))
    rows += [(500, None, "h0", None, "x"), (501, "", "h0", 0, "x"), (502, LONG + "\n\nNext page", "h1", 7, "x")]
    rows += [(600 + i, "copied page\nwith two lines", "h2", 7, "x") for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, lines string")

    def clean(text, host):
        if host is None or text is None:
            return text
        pages = {t for _, t, h, *_ in rows if h == host and t is not None}
        keep = []
        for line in text.split("\n"):
            n = sum(line.strip() in {x.strip() for x in page.split("\n")} for page in pages)
            if not (line.strip() and n >= 5 and n > 0.3 * len(pages)):
                keep.append(line)
        return "\n".join(keep)

    cleaned = lines.without_boilerplate(docs, max_share=0.3, min_pages=5)
    found = {r.doc_id: r for r in cleaned.collect()}
    assert cleaned.columns == docs.columns and len(found) == len(rows)
    assert {i: r.text for i, r in found.items()} == {i: clean(t, h) for i, t, h, *_ in rows}
    assert found[501].n_chars == 0 and found[502].n_chars == len(LONG) + 1
    assert found[600].text == "copied page\nwith two lines"
    assert lines.without_boilerplate(docs.limit(0)).count() == 0


def test_small_hosts_lose_their_boilerplate_too(spark):
    rng = random.Random(14)
    texts = [f"Home | About\n{sentence(rng)}\n{sentence(rng)}" for _ in range(6)]
    docs = spark.createDataFrame([(i, t, "small") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in lines.without_boilerplate(docs).collect()}
    assert found == {i: t.split("\n", 1)[1] for i, t in enumerate(texts)}


def test_near_copies_of_a_page_keep_their_lines(spark):
    """A long page, and copies of it that differ in the last word."""
    rng = random.Random(15)
    article = "\n".join(sentence(rng, 100) for _ in range(40))
    texts = [f"{article} {word}" for word in WORDS[:20]] + [sentence(rng) for _ in range(60)]
    docs = spark.createDataFrame([(i, f"Home | About\n{t}", "host") for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in lines.without_boilerplate(docs).collect()}
    assert found == dict(enumerate(texts))


def test_leaks_are_found_and_clean_documents_are_not(spark):
    rng = random.Random(6)
    items = [(i, sentence(rng)) for i in range(20)] + [(20, None), (21, "too short"), (22, sentence(rng, 500)), (3, "")]
    edited = items[1][1].split()
    edited[7], edited[15] = "changed", "words"
    del edited[22]
    edited.insert(11, "added")
    docs = [(0, sentence(rng) + " " + items[0][1].upper() + ". " + sentence(rng)), (1, "x " + " ".join(edited)),
            (2, LONG + items[2][1]), (3, None), (4, ""), (None, items[0][1]), (5, items[22][1]), (5, items[22][1]),
            (6, f"{items[4][1]} {sentence(rng)} {items[4][1]} {items[5][1]}"), (7, items[21][1])]
    docs += [(100 + i, sentence(rng, 300)) for i in range(60)]
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.leaked_items(frame, benchmark).collect()}
    assert set(found) == {(0, 0), (1, 1), (2, 2), (5, 22), (6, 4), (6, 5)}
    assert found[0, 0].score == 1 and (found[0, 0].first_word, found[0, 0].end_word) == (30, 60)
    assert 0.7 < found[1, 1].score < 1
    assert decontamination.leaked_items(frame, benchmark.limit(0)).count() == 0
    assert decontamination.leaked_items(frame.limit(0), benchmark).count() == 0


def test_an_edited_copy_is_found_in_every_document_that_has_it(spark):
    """One edited version of an item, made up for the test, that stands in many documents."""
    rng = random.Random(12)
    item = sentence(rng, 38)
    edited = item.split()
    for place in (7, 15, 23, 31):
        edited[place] = "changed"
    docs = [(i, f"{sentence(rng)} {' '.join(edited)} {sentence(rng)}") for i in range(40)]
    found = decontamination.leaked_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                         spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(r.doc_id for r in found.collect()) == list(range(40))


def test_a_copy_without_five_unchanged_words_in_a_row_is_found(spark):
    """Every fifth word of the copy is changed for the test."""
    item = sentence(random.Random(13), 38)
    text = " ".join("changed" if i % 5 == 4 else word for i, word in enumerate(item.split()))
    found = decontamination.leaked_items(spark.createDataFrame([(1, text)], "doc_id long, text string"),
                                         spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert [r.doc_id for r in found.collect()] == [1]


def test_leaks_are_dropped_from_rows_without_an_id(spark, tmp_path):
    rng = random.Random(16)
    item, clean = sentence(rng), sentence(rng)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(None, item), (None, clean), (1, item), (2, clean), (3, None)], "doc_id long, text string")
    kept = decontamination.decontamination_stage(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {(None, clean), (2, clean), (3, None)}


def test_benchmark_in_blocks_gives_the_same_leaks(spark, monkeypatch):
    rng = random.Random(7)
    items = [(i, sentence(rng)) for i in range(12)]
    docs = spark.createDataFrame([(i, sentence(rng) + " " + t) for i, t in items], "doc_id long, text string")
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 600)
    found = decontamination.leaked_items(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(12)]


@pytest.mark.parametrize("fairness", [0.0, 10.0])
def test_group_names_are_not_toxic(fairness):
    """Made-up labels in which insults often come with one group's name."""
    rng = random.Random(8)
    texts, toxic = [], []
    for _ in range(1500):
        bad = rng.random() < 0.3
        words = {rng.choice(WORDS) for _ in range(12)}
        if bad and rng.random() < 0.7:
            words.add(rng.choice(["insultum", "slurrum"]))
        if rng.random() < (0.9 if bad else 0.03):
            words.add("muslims")
        elif rng.random() < 0.1:
            words.add("christians")
        texts.append(words)
        toxic.append(float(bad))
    model = toxicity.fit(texts, toxicity.np.array(toxic), fairness)
    gap = abs(model.weights.get("muslims", 0) - model.weights.get("christians", 0))
    assert model.score("you insultum") > 0.5 > model.score("many muslims live here")
    assert gap < 0.5 if fairness else gap > 2


def test_toxicity_of_odd_documents(spark):
    rng = random.Random(9)
    rows = [(i, sentence(rng) + (" insultum" if i % 4 == 0 else "")) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)], "doc_id long, toxic int")
    rows += [(900, None), (901, ""), (902, LONG + "Insultum!"), (None, "insultum")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scored = toxicity.with_toxicity(docs, toxicity.fit_on_labels(docs, labels))
    found = {r.doc_id: r.toxicity for r in scored.collect()}
    assert all((found[i] >= 0.5) == (i % 4 == 0) for i in range(200))
    assert found[900] == found[901] < 0.5 < found[902] and found[None] > 0.5
    assert toxicity.with_toxicity(docs, toxicity.fit_on_labels(docs, labels.limit(0))).select(
        "toxicity").distinct().count() == 1
