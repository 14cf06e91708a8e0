"""Benchmark items planted in made-up documents: whole, changed, inconsistent and unrelated."""

from __future__ import annotations

import random

from orderflow.llm.decontamination import contaminated_documents

ITEM = ("A train leaves the old station with 40 people and stops twice, and then Maria counts 12 people more, "
        "so how many of the 40 people does Maria see after 3 hours on the way home")


def test_finds_copies_and_changed_figures_only(spark):
    rng = random.Random(6)
    noise = lambda n: " ".join(rng.choices([f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)], k=n))
    changed = ITEM.replace("40", "1,250").replace("12", "7").replace("Maria", "Tom").replace("hours", "days")
    inconsistent = changed.replace("the 1,250", "the 99").replace("does Tom", "does Ann")
    texts = [f"{noise(300)} {ITEM} {noise(50)}", f"{noise(30)}\n{changed}\n", inconsistent, noise(500), "", None,
             f"{ITEM.upper()}", ITEM, ITEM]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(7, ITEM, 1), (None, ITEM, 1)],
                                 "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(1, ITEM), (2, "too short to tell"), (3, None), (4, noise(40)), (None, ITEM)],
                                  "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["changed"] for r in contaminated_documents(docs, items).collect()}
    assert {k: v for k, v in got.items() if k[0] is not None} == {
        (0, 1): False, (1, 1): True, (6, 1): False, (7, 1): False, (8, 1): False}


def test_copies_in_any_letter_case_and_script(spark):
    names = ("Last year Anna Lindt met Boris Kahn in Oslo, and then Carla Diaz went with Anna to Rome by night train while "
             "old Boris stayed at home with Emil for the whole long winter")
    chinese = "\u4e00\u4e2a\u5de5\u4eba\u6bcf\u5929\u5728\u5de5\u5382\u91cc\u505a\u5341\u4e8c\u5f20\u6728\u684c\u5b50\u5e76\u4e14\u5356\u6389\u4e09\u5f20"
    texts = [f"so {names.lower()} it was", names.upper(), f"\u4eca\u5929\u6211\u4eec\u8bf4{chinese}\u7136\u540e\u56de\u5bb6\u3002", names,
             names.replace("Anna", "Greta").replace("Boris", "Pavel").replace("Rome", "Bonn"), chinese[:7]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, names), (2, chinese)], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["changed"] for r in contaminated_documents(docs, items).collect()}
    assert got == {(0, 1): False, (1, 1): False, (2, 2): False, (3, 1): False, (4, 1): True}


def test_one_edited_figure_drops_only_its_own_windows(spark):
    sums = ("A farmer puts 3 red apples into the first basket and 5 green apples into the second one, "
            "so how many apples are there in all when evening comes")
    texts = [ITEM.replace("the 40", "the 99"), sums.replace("3", "4").replace("5", "4"), sums]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, ITEM), (2, sums)], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r for r in contaminated_documents(docs, items).collect()}
    assert {k: r["changed"] for k, r in got.items()} == {(0, 1): True, (1, 2): True, (2, 2): False}
    # Eight windows hold the edited figure; one of them has too few plain words to be searched.
    assert got[0, 1]["matched_windows"] == got[0, 1]["item_windows"] - 7
    assert got[1, 2]["matched_windows"] == got[1, 2]["item_windows"]


def test_short_and_dense_items_are_found_as_exact_copies(spark):
    short, dense = "Who painted the old bridge?", "12 km + 7 km = 19 km, 1,200 kg - 200 kg = 1000 kg"
    texts = [f"Quiz: {short.lower()} Nobody knows.", f"Sums\n{dense}.", dense.replace("= 1000", "= 900"),
             "who painted the old bridges", "they who painted the old", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, short), (2, dense), (3, ITEM), (4, ""), (5, None)], "item_id long, text string")
    got = [tuple(r) for r in contaminated_documents(docs, items).collect()]
    assert sorted(got) == [(0, 1, 1, 1, False), (1, 2, 1, 1, False)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, ITEM)], "doc_id long, text string")
    items = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    assert contaminated_documents(docs.limit(0), items).count() == 0
    assert contaminated_documents(docs, items.limit(0)).count() == 0
