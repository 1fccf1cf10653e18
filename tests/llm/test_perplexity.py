from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chainmart.llm.jobs import document_perplexity
from chainmart.llm.perplexity import _bitmap, _sharded_ngrams, pair_counts, perplexities, quality_by_perplexity


def discounts(counts):
    n = Counter(counts)
    if not (n[1] and n[2] and n[3]):
        return lambda c: 0.5 if c else 0
    y = n[1] / (n[1] + 2 * n[2])
    off = [min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.05), k - 0.05) for k in (1, 2, 3)]
    return lambda c: off[min(c, 3) - 1] if c else 0


def plain_model(texts):
    """Probability of a word after another, worked out from the definition."""
    pairs = Counter()
    for text in texts:
        words = ["<s>", *(text or "").lower().split(), "</s>"]
        pairs.update(zip(words, words[1:]))
    ways, total = Counter(w for _, w in pairs), Counter()
    for (v, _), n in pairs.items():
        total[v] += n
    off, off_ways = discounts(pairs.values()), discounts(ways.values())
    rest = sum(off_ways(n) for n in ways.values()) / len(pairs)

    def probability(v, w):
        lower = (ways[w] - off_ways(ways[w])) / len(pairs) + rest / (len(ways) + 1)
        if not total[v]:
            return lower
        spared = sum(off(n) for (x, _), n in pairs.items() if x == v) / total[v]
        return (pairs[v, w] - off(pairs[v, w])) / total[v] + spared * lower

    return probability, ways


def invented_texts(n):
    rng = random.Random(4)
    return [" ".join(f"W{int(rng.paretovariate(0.7)) % 60}" for _ in range(rng.randrange(1, 40))) for _ in range(n)]


def test_perplexity_equals_the_definition(spark):
    trusted, others = invented_texts(60), [*invented_texts(90)[60:], "never seen words", "w1", None, "", " \n "]
    p, ways = plain_model(trusted)
    assert math.isclose(sum(p("w1", w) for w in ways) + p("w1", "never"), 1)
    frame = spark.createDataFrame(list(enumerate(trusted + others)), "key long, text string").repartition(3)
    found = {r.key: r.perplexity for r in perplexities(frame, pair_counts(frame.where("key < 60"))).collect()}
    for i, text in enumerate(trusted + others):
        words = ["<s>", *(text or "").lower().split(), "</s>"]
        if len(words) == 2:
            assert i not in found
            continue
        surprise = -sum(math.log(p(v, w)) for v, w in zip(words, words[1:])) / (len(words) - 1)
        assert math.isclose(found[i], math.exp(surprise), rel_tol=1e-4), text


@pytest.mark.parametrize(("frequent", "power"), [(0, 15), (0, 5), (40, 15), (300, 15)])
def test_what_tasks_hold_of_the_model_changes_no_result(spark, frequent, power):
    texts = [*invented_texts(80), "never seen words"]
    frame = spark.createDataFrame(list(enumerate(texts)), "key long, text string").repartition(3)
    counts = pair_counts(frame.where("key < 50"))
    whole = {r.key: r.perplexity for r in perplexities(frame, counts).collect()}
    bounded = {r.key: r.perplexity for r in perplexities(frame, counts, frequent=frequent, bitmap_power=power).collect()}
    assert len(whole) == len(texts) and bounded == pytest.approx(whole, rel=1e-9)


@pytest.mark.parametrize("frequent", [0, 1000])
def test_a_word_repeated_very_often(spark, frequent):
    trusted, text = invented_texts(60), "w1 w9 " * 20_000
    p, _ = plain_model(trusted)
    words = ["<s>", *text.split(), "</s>"]
    surprise = -sum(n * math.log(p(*pair)) for pair, n in Counter(zip(words, words[1:])).items()) / (len(words) - 1)
    frame = spark.createDataFrame([*enumerate(trusted), (99, text)], "key long, text string")
    found = perplexities(frame, pair_counts(frame.where("key < 60")), frequent=frequent).where("key = 99").first()
    assert math.isclose(found.perplexity, math.exp(surprise), rel_tol=1e-4)


def test_only_rare_ngrams_of_the_model_are_shuffled(spark):
    frame = spark.createDataFrame([("common words",), ("rare words",)], "text string")
    ngrams = [r.ngram for r in pair_counts(frame).collect()]
    known, rare = ngrams[:2], ngrams[2:]
    bitmap = _bitmap(spark.createDataFrame([(x,) for x in rare], "ngram long"), 15)
    known = np.sort(np.array(known).view(np.uint64))
    batch = pa.RecordBatch.from_pydict({"id": [7, 8, 9], "text": ["common words", "rare words", "others that no trusted text has"]})
    rows = list(_sharded_ngrams(4, known, np.ones(len(known), np.int32), bitmap)(iter([batch])))
    sent = sum(len(x.column("ngrams").flatten()) for x in rows)
    occurring = [x for text in ("common words", "rare words") for x in {r.ngram for r in pair_counts(spark.createDataFrame([(text,)], "text string")).collect()}]
    assert sent == sum(x in rare for x in occurring)


def test_clean_documents_stay_and_much_junk_goes(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = document_perplexity(spark, folder).join(labels, "doc_id")
    share = F.avg(F.col("kept").cast("int"))
    unseen = found.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    assert unseen.where("quality = 1 AND toxic = 0").agg(share).first()[0] > 0.97
    assert found.where("quality = 0").agg(share).first()[0] < 0.6


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "some words here", None), (1, "some words here", "en"), (2, None, "en"), (3, "", "x")], "doc_id long, text string, lang string")
    rows = quality_by_perplexity(docs, docs.select("doc_id").limit(1)).collect()
    assert len(rows) == 4 and all(r.kept == (r.doc_id == 1) for r in rows)
    assert not any(r.kept for r in quality_by_perplexity(docs, docs.limit(0)).collect())
    assert quality_by_perplexity(docs.limit(0), docs).count() == 0
