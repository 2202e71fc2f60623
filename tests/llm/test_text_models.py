"""Language mixtures and toxicity: held-out accuracy on made-up texts."""

import random

from adweave.llm.language_mixture import detect_languages, fit_letter_model
from adweave.llm.toxicity import fit_toxicity, toxicity_scores

SYLLABLES = {"aa": ["ka", "to", "mi", "ru", "sen"], "bb": ["scht", "ein", "gru", "pf", "ung"], "cc": ["eau", "qui", "oix", "lle", "ment"]}


def made_up(lang, seed, words=40):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words)) + "."


def test_languages_and_their_shares(spark):
    rows = [(made_up(lang, i), lang) for lang in SYLLABLES for i in range(30)] + [(None, "aa"), ("text", None)]
    model = fit_letter_model(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["aa", "bb", "cc"]
    texts = [(i, made_up(lang, 100 + i)) for i, lang in enumerate(SYLLABLES)]
    texts += [(3, made_up("aa", 7, 90) + " " + made_up("bb", 7, 30)), (4, None), (5, ""), (6, "123 ..."), (7, made_up("cc", 1) * 3000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r["doc_id"]: r for r in detect_languages(docs, model).collect()}
    assert [found[i]["lang_pred"] for i in range(8)] == ["aa", "bb", "cc", "aa", "und", "und", "und", "cc"]
    assert found[3]["languages"] == ["aa", "bb"] and abs(found[3]["score"] - 0.75) < 0.05
    assert found[0]["languages"] == ["aa"] and found[0]["score"] == 1 and found[4]["score"] == 0
    nothing = fit_letter_model(spark.createDataFrame([], "text string, lang string"))
    assert {r["lang_pred"] for r in detect_languages(docs, nothing).collect()} == {"und"}


def test_toxicity_of_held_out_texts(spark):
    """The insults are made up; half of the toxic texts hold another form of them."""
    def text(i):
        insult = random.Random(i).choice(["zgrompf", "zgromping", "vlaxxor"]) if i % 4 == 0 else ""
        return made_up("aa", i, 30) + f" {insult} " + made_up("aa", -i, 20)
    rows = [(i, text(i), int(i % 4 == 0)) for i in range(1, 600)] + [(1000, None, 1), (1001, "x", None), (1002, "", 0)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = fit_toxicity(labelled.drop("toxic"), labelled.drop("text"))
    held = [(i, text(i)) for i in range(2000, 2100)] + [(3000, None), (3001, ""), (3002, made_up("aa", 1) * 2000 + " zgromping")]
    found = {r["doc_id"]: r["score"] for r in toxicity_scores(spark.createDataFrame(held, "doc_id long, text string"), machine).collect()}
    right = sum((found[i] >= 0.5) == (i % 4 == 0) for i in range(2000, 2100))
    assert right >= 98 and found[3000] < 0.5 and found[3001] < 0.5 and found[3002] >= 0.5


def test_toxicity_without_labels(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, toxic int")
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    for labelled in (empty, spark.createDataFrame([(i, f"word{i} text", 1) for i in range(20)], empty.schema)):
        machine = fit_toxicity(labelled.drop("toxic"), labelled.drop("text"))
        assert [r["score"] < 0.1 for r in toxicity_scores(docs, machine).collect()] == [True, True]
        assert toxicity_scores(docs.limit(0), machine).count() == 0
