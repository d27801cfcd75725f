"""License notices at known places."""

from salespark.llm import licenses


def test_notices_are_found_with_their_spans(spark):
    mit, gpl = licenses.TEMPLATES["MIT"], licenses.TEMPLATES["GPL-3.0"]
    rows = [(1, f"Intro words here.\n{mit}.\nMore words follow."), (2, "nothing of the kind " * 50), (3, None),
            (4, ""), (5, f"{gpl.upper()} and later {gpl}!"), (6, gpl.replace("work", "fine program")),
            (7, "Released " * 30), (None, mit), (1, mit)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, license string")
    found = licenses.find_licenses(docs).collect()
    got = sorted(((r.doc_id, r.license, r.start, r.end) for r in found), key=str)
    want = [(1, "MIT", 18, 18 + len(mit)), (1, "MIT", 0, len(mit)), (None, "MIT", 0, len(mit)),
            (5, "GPL-3.0", 0, len(gpl)), (5, "GPL-3.0", len(gpl) + 11, 2 * len(gpl) + 11), (6, "GPL-3.0", 0, len(gpl) + 8)]
    assert got == sorted(want, key=str)
    assert all(r.coverage == 1 for r in found if r.doc_id != 6)
    assert licenses.find_licenses(docs.where("false")).count() == 0


def test_notices_that_lack_a_rare_word_are_found(spark):
    gpl = licenses.TEMPLATES["GPL-3.0"]
    partly = gpl.replace("General ", "")
    texts = [f"{gpl}. Some words of “other” text stand between. {partly}.", f"{partly} {gpl} {partly}",
             f"{partly}. " + "Plain words follow. " * 50 + "In general."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r.doc_id, r.start, r.end) for r in licenses.find_licenses(docs).collect() if r.license == "GPL-3.0")
    assert [(i, texts[i][a:b]) for i, a, b in found] == [
        (0, gpl), (0, partly), (1, partly), (1, gpl), (1, partly), (2, partly)]


def test_whole_licenses_are_covered_to_their_end(spark):
    names = ["MIT-text", "BSD-2-Clause-text", "BSD-3-Clause-text", "MPL-2.0-text", "LGPL-2.1-text", "Apache-2.0-header"]
    texts = ["Some words before. " + licenses.TEMPLATES[n].strip() for n in names]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.license): r for r in licenses.find_licenses(docs).collect()}
    for i, name in enumerate(names):
        assert found[i, name].coverage == 1 and found[i, name].start == 19 and found[i, name].end >= len(texts[i]) - 2
    assert found[2, "BSD-3-Clause-text"].coverage > found[1, "BSD-3-Clause-text"].coverage


def test_every_notice_of_the_documents_is_found(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    got = {tuple(r) for r in licenses.licensed_documents(spark, f"{data_dir}/sf0.1").select("doc_id", "license").collect()}
    for name in ("Apache-2.0", "MIT", "GPL-3.0", "CC-BY-NC-4.0"):
        want = {r.doc_id for r in docs.where(docs.text.contains(licenses.TEMPLATES[name])).collect()}
        assert want and want == {i for i, n in got if n == name}
