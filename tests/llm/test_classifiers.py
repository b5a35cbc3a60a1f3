import numpy as np
from pyspark.sql import functions as F

from adpulse.llm.language import identify_languages, learn_languages
from adpulse.llm.toxicity import fit_ftrl, learn_toxicity, score_toxicity
from tests.llm.texts import ODD_TEXTS


def learn():
    """A hash keeps a fifth of the rows out of both models."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(5)) != 0


def test_languages_of_held_out_documents(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    found = identify_languages(docs, learn_languages(docs, learn())).where(~learn()).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) >= 0.98
    assert all(0.25 <= r.score <= 1 for r in found)


def test_odd_texts_have_a_language_or_none(spark, make_docs, medium_dir):
    model = learn_languages(spark.read.parquet(f"{medium_dir}/documents.parquet"), F.lit(True))
    rows = list(enumerate(ODD_TEXTS)) + [(None, "123 !")]
    docs = make_docs(rows).withColumn("score", F.lit("replaced"))
    found = identify_languages(docs, model).collect()
    assert len(found) == len(rows) and found[0].source is None
    for r in found:
        assert (r.lang_pred == "und") == (not r.text or not any(map(str.isalpha, r.text)))
        assert 0 <= r.score <= 1
    assert identify_languages(make_docs([]), model).count() == 0


def test_nothing_to_learn_languages_from(make_docs):
    docs = make_docs([(1, "a")]).withColumn("lang", F.lit(None).cast("string"))
    assert identify_languages(docs, learn_languages(docs, F.lit(True))).first().lang_pred == "und"


def test_toxicity_of_held_out_documents(spark, data_root):
    tables = [spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels")]
    scored = score_toxicity(tables[0], learn_toxicity(*tables, learn())).join(tables[1], "doc_id").where(~learn()).collect()
    toxic, clean = ([r.score for r in scored if r.toxic == label] for label in (1, 0))
    assert np.mean([np.mean(np.array(clean) < score) for score in toxic]) >= 0.95
    assert np.mean(np.array(clean) < 0.5) >= 0.99


def test_odd_texts_and_labels(spark, make_docs):
    rows = [(i, text) for i, text in enumerate(ODD_TEXTS * 4)] + [(100 + i, f"word{i} nasty thing") for i in range(60)]
    labels = spark.createDataFrame(
        [(i, int(i >= 100)) for i, _ in rows] + [(None, 1), (3, None), (120, 0)], "doc_id long, toxic int")
    docs = make_docs(rows + [(None, None)])
    found = score_toxicity(docs, learn_toxicity(docs, labels, F.lit(True))).collect()
    assert len(found) == len(rows) + 1 and all(0 <= r.score <= 1 for r in found)
    scores = {r.doc_id: r.score for r in found}
    assert min(scores[i] for i in range(100, 160)) > max(scores[i] for i in range(60))
    none = learn_toxicity(make_docs([]), labels.limit(0), F.lit(True))
    assert score_toxicity(docs, none).select(F.max("score")).first()[0] == 0.5


def test_ftrl_keeps_few_weights():
    draw = np.random.default_rng(0)
    labels = draw.integers(0, 2, 600)
    rows = [np.unique(np.append(draw.integers(10, 5000, 30), [0, 1 + label])) for label in labels]
    numbers, values = fit_ftrl(rows, labels)
    weights = dict(zip(numbers.tolist(), values.tolist()))
    assert weights[2] > 0 > weights[1] and len(weights) < 50
