"""The corpus stages one after another on a small made-up corpus whose columns are named like the operators' own."""

import random

import corpus_pipeline

EXTRA = ["n_dropped", "n_lines", "lang_pred", "others", "fingerprint", "component_id", "id", "key", "named", "_drops", "a.b"]
WORDS = {
    "en": "the river runs past old mills and over stones while people walk home from work".split(),
    "de": "der Fluss fließt an alten Mühlen vorbei und über Steine während Leute nach Hause gehen".split(),
}
LEAK = "seven grey geese crossed nine frozen lakes before anyone in the northern village had noticed their slow and silent flight"


def made_corpus():
    rng = random.Random(9)
    rows = []
    for i in range(60):
        lang = "en" if i % 2 else "de"
        lines = [" ".join(rng.choice(WORDS[lang]) + str(rng.randrange(99)) * (rng.random() < 0.3) for _ in range(15)) for _ in range(4)]
        rows.append([i, "\n".join(lines), lang])
    rows[10][1] = rows[8][1]  # a copy that loses all its lines
    rows[12][1] = rows[14][1] = "der Fluss\nan alten\nund über"  # copies of lines too short to count
    rows[11][1] += "\n" + LEAK
    rows[20][1] = rows[21][1].split("\n")[0] + "\n" + rows[20][1]
    rows += [[100, None, None], [101, "", "en"], [102, "1 2 3 !", None]]
    return rows


def test_own_columns_come_through_every_stage(spark, scratch_dir):
    rows = made_corpus()
    names = ["doc_id", "text", "lang", "n_chars", *EXTRA]
    ddl = "doc_id long, text string, lang string, n_chars long, " + ", ".join(f"`{c}` string" for c in EXTRA)
    spark.createDataFrame([(*r, 0, *[f"{c} {r[0]}" for c in EXTRA]) for r in rows], ddl).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, LEAK)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == names, name
        found = {r["doc_id"]: r for r in docs.collect()}
        assert all(r[c] == f"{c} {i}" for i, r in found.items() for c in EXTRA), name
    texts = {i: t for i, t, _ in rows}
    assert set(found) == set(range(60)) - {11, 14}
    assert found[10]["text"] == ""
    first = texts[20].split("\n", 1)
    assert found[20]["text"] == texts[20] and found[21]["text"] == texts[21].split("\n", 1)[1] and first[0] in texts[21]
    tokens = {r["doc_id"]: r["text"] for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert tokens == {i: r["text"] for i, r in found.items()}


def test_stages_take_an_empty_table(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).collect() == []


def test_leaks_are_found_before_documents_are_joined(spark, scratch_dir):
    spark.createDataFrame([(1, LEAK)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    spark.createDataFrame([(1, LEAK), (2, "something else"), (None, LEAK)], "doc_id long, text string").write.parquet(f"{scratch_dir}/docs")
    kept = corpus_pipeline.drop_leaked_benchmarks(spark, spark.read.parquet(f"{scratch_dir}/docs"), scratch_dir)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" not in plan and "SortMergeJoin" not in plan
    assert sorted(r["text"] for r in kept.collect()) == [LEAK, "something else"]


def test_token_tasks_hold_one_python_worker(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "a short text"), (2, "a longer text " * 900), (3, None)], "doc_id long, text string")
    made = corpus_pipeline.encode(spark, docs, scratch_dir)
    assert made._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert {r["doc_id"]: r["text"] for r in made.collect()} == {1: "a short text", 2: "a longer text " * 900, 3: None}
