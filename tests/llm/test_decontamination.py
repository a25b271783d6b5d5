"""Benchmark items hidden in documents; all questions and texts are made up for the test."""

import random

from pyspark.sql import functions as F

from gridlens.llm.decontamination import find_contamination, remove_contaminated, template

ITEMS = [
    (1, "If the train leaves with Alice at 9 and travels 120 km, then 9 more people and Alice wait for 35 minutes. How far is it?"),
    (2, "What is the name of the river that runs through the old town and under all of its seven bridges?"),
    (3, None),
    (4, "too short"),
]


def test_template_types_its_placeholders():
    data, values = template("IT took Bob 3.5 kg, or 20% (of all)")
    assert data.split() == [b"it", b"took", b"\x03", b"\x01", b"\x02", b"or", b"\x01", b"\x02", b"of", b"all"]
    assert values == ["Bob", "3.5", "kg", "20", "%"]
    assert template("LA ÉCOLE, ÑOS")[0].split() == template("la école ños")[0].split()
    assert template(None) == (b"", [])


def test_finds_copies_and_rewordings(spark):
    rng = random.Random(0)
    filler = lambda: " ".join(rng.choice(["apple", "stone", "green", "walks", "under"]) for _ in range(60))
    train = ITEMS[0][1]
    other = train.replace("Alice", "Bertha").replace("120 km", "75 miles").replace("9", "4").replace("35", "50")
    torn = train.replace("at 9", "at 4").replace("Alice wait", "Zoe wait")  # one value stands for two
    docs = [
        (0, filler()), (1, filler() + " " + train + " " + filler()), (2, other), (3, torn), (4, ITEMS[1][1].upper()),
        (5, None), (6, ""), (7, ITEMS[1][1][:40]), (1, filler()), (8, " ".join(["7"] * 300)),
    ]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("window", F.lit("x"))
    items = spark.createDataFrame([*ITEMS, ITEMS[0]], "item_id long, text string")
    got = find_contamination(table, items).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["item_id"], r["reworded"]) for r in got] == [(1, 1, False), (2, 1, True), (4, 2, False)]
    assert all(r["coverage"] > 0.9 for r in got)  # the first word may read as a name inside a text
    assert sorted(r["doc_id"] for r in remove_contaminated(table, items).collect()) == [0, 3, 5, 6, 7, 8]
    assert find_contamination(table.limit(0), items).count() == 0
    assert find_contamination(table, items.limit(0)).count() == 0


def found(spark, item, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    return sorted(r["doc_id"] for r in find_contamination(docs, items).collect())


def test_finds_lightly_edited_copies(spark):
    item = "the old baker sold seven loaves and then gave every child in the street one warm roll for free"
    words = item.split()
    texts = [" ".join([*words[:9], *new, *words[9 + cut :]]) for new, cut in ((["each"], 1), (["nearly"], 0), ([], 1))]
    assert found(spark, item, [*texts, " ".join(reversed(words))]) == [0, 1, 2]


def test_finds_short_and_number_heavy_items(spark):
    assert found(spark, "What is 45% of 380?", ["Then: what is 45% of 380? Say it.", "what is 30% of 380?"]) == [0]
    row = "What comes next: 2, 4, 8, 16, 32, 64, 128, 256, 512?"
    assert found(spark, row, ["So. " + row, "7 " * 50, "1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11"]) == [0]


def test_finds_copies_in_other_case(spark):
    item = "Which king of England signed the Magna Carta at Runnymede in 1215?"
    assert found(spark, item, [item, item.lower(), item.upper(), "which king of france was it"]) == [0, 1, 2]
