"""The corpus pipeline on made-up documents."""

import numpy as np

import corpus_pipeline

ITEM = "alpha bravo charlie delta echo foxtrot golf hotel india juliet kilo lima"


def test_each_stage_takes_effect(spark, tmp_path):
    words = [f"word{i}" for i in range(400)]
    rng = np.random.default_rng(7)
    good = [" ".join(rng.choice(words, 120)) for _ in range(60)]
    bad = [" ".join([*rng.choice(words, 60), *["awful"] * 5, *rng.choice(words, 40)]) for _ in range(30)]
    more = [good[0], good[1] + " token=abcdef123456", good[2] + " " + ITEM, None, "", "word1 " * 30_000]  # the token is made up
    rows = [(i, t, "en", "s", None, "clash") for i, t in enumerate(good + bad + more)]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, lang string, source string, n_chars long, component_id string")
    labels = spark.createDataFrame([(i, 1, int(i >= 60)) for i in range(90)], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    for name, table in (("documents", docs), ("labels", labels), ("benchmark", benchmark)):
        table.write.parquet(f"{tmp_path}/{name}.parquet")

    now, seen = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = corpus_pipeline.stored(stage(spark, now, str(tmp_path)), "stage")
        assert now.schema.names == docs.schema.names
        seen[name] = {r.doc_id: r.text for r in now.collect()}
    assert set(range(60)) <= seen["quality"].keys() and not seen["quality"].keys() & set(range(60, 90))
    assert set(range(60)) <= seen["near_duplicates"].keys() and 90 not in seen["near_duplicates"]
    assert 92 not in seen["decontamination"] and set(range(60)) <= seen["decontamination"].keys()
    assert all(seen["secrets"][i] == good[i] for i in range(60))
    assert all("abcdef123456" not in (t or "") for t in seen["secrets"].values())
    assert corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().count() == len(seen["secrets"])
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0, name


def test_rows_with_repeated_and_null_ids(spark, tmp_path):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, "one text that comes again"), (1, "one text that comes again"), (None, "one text that comes again"), (1, "something else with this id"),
            (None, "no id and no copy of it"), (None, "before " + ITEM), (2, ITEM + " after"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [rows[0], *rows[3:]]))
    clean = corpus_pipeline.drop_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted(map(str, map(tuple, clean))) == sorted(map(str, [*rows[:5], rows[7]]))
