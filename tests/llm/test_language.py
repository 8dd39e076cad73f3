from itertools import product

import numpy as np

from tests.conftest import data_dir
from tests.llm.rows import documents, odd_rows
from turnout.llm.jobs import document_language
from turnout.llm.language import WORD, WordLanguages, fit_languages, predict_language


def test_marginals_equal_all_paths():
    rng, model = np.random.default_rng(1), WordLanguages("abc")
    model.follow = rng.normal(size=(3, 3))
    scores, real = rng.normal(size=(2, 5, 3)), np.arange(5) < np.array([[5], [3]])
    likely, changes = model.marginals(scores, real)
    want_changes = np.zeros((3, 3))
    for c, n in enumerate((5, 3)):
        want, total, own = np.zeros((n, 3)), 0, np.zeros((3, 3))
        for path in product(range(3), repeat=n):
            steps = list(zip(path, path[1:]))
            weight = np.exp(sum(scores[c, t, x] for t, x in enumerate(path)) + sum(model.follow[s] for s in steps))
            total += weight
            for t, x in enumerate(path):
                want[t, x] += weight
            for s in steps:
                own[s] += weight
        np.testing.assert_allclose(likely[c, :n], want / total)
        want_changes += own / total
    np.testing.assert_allclose(changes, want_changes)


def test_words_of_mixed_text_are_labelled_one_by_one():
    left, right = ["walking", "talking", "going", "being", "thing"], ["chanter", "parler", "manger", "rêver", "aller"]
    model = WordLanguages(["x", "y"]).fit([" ".join(left * 20), " ".join(right * 20)] * 10, ["x", "y"] * 10)
    found = model.label(["sing talking going parler chanter", None, "12 !?"])
    assert found[0].argmax(axis=1).tolist() == [0, 0, 0, 1, 1] and [len(x) for x in found[1:]] == [0, 0]


def test_held_out_accuracy(spark):
    base = data_dir("sf0.1")
    truth = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    rows = document_language(spark, base).where("held_out").join(truth, "doc_id").toPandas()
    assert (rows["lang_pred"] == rows["lang"]).mean() > 0.98


def test_odd_rows(spark):
    docs = documents(spark, odd_rows())
    learned = docs.selectExpr("doc_id", "text", "case when doc_id in (903, 905) then 'a' when doc_id = 907 then 'b' end as lang")
    got = predict_language(docs, fit_languages(learned)).collect()
    assert len(got) == len(odd_rows())
    for r in got:
        letters = any(c.isalpha() for c in r.text or "")
        assert (r.language.lang in ("a", "b")) == letters and 0 <= r.language.score <= 1
    nothing = predict_language(docs, fit_languages(learned.limit(0)))
    assert {r.language.lang for r in nothing.collect()} == {"und"}


def test_words_are_letters_with_their_signs():
    assert WORD.findall("हिन्दी ½ ² 7 don't") == ["हिन्दी", "don", "t"]
    assert "".join(WORD.findall("ab" * 100)) == "ab" * 100


def test_rare_languages_are_learned(spark):
    rows = [(i, f"going walking talking {i}", "x") for i in range(60)] + [(99, "parler chanter manger rêver", "y"), (100, "½ ²", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.language.lang for r in predict_language(docs, fit_languages(docs, per_language=20)).collect()}
    assert found[99] == "y" and found[3] == "x" and found[100] == "und"
