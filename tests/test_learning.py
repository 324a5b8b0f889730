"""Held-out quality of the learned models."""

import math

from pyspark.sql import functions as F

from echolens.operators import learning
from echolens.plans import jobs

from conftest import data_dir


def test_forecast_beats_the_median(spark):
    root = data_dir("sf0.01")
    typed = jobs.typed_retweets(spark, root)
    train, later = learning._split(learning.post_examples(typed), learning.TRAIN_CUTOFF)
    labels = sorted(r.label_count for r in train.select("label_count").collect())
    median = labels[(len(labels) - 1) // 2]
    pred = jobs.engagement_forecast(spark, root)
    j = pred.join(later.select("topic", "post_id", "label_count"), ["topic", "post_id"]).collect()
    assert len(j) == later.count() and all(r.predicted >= 0 for r in j)
    mae = sum(abs(math.log1p(r.predicted) - math.log1p(r.label_count)) for r in j) / len(j)
    base = sum(abs(math.log1p(median) - math.log1p(r.label_count)) for r in j) / len(j)
    assert mae < base


def test_classifier_ranks_viral_posts_first(spark):
    root = data_dir("sf0.01")
    typed = jobs.typed_retweets(spark, root)
    _, later = learning.labelled_examples(typed)
    prob = jobs.viral_post_classifier(spark, root)
    rows = prob.join(later.select("topic", "post_id", "label"), ["topic", "post_id"]).collect()
    assert all(0.0 <= r.probability <= 1.0 for r in rows)
    pos = [r.probability for r in rows if r.label == 1]
    neg = [r.probability for r in rows if r.label == 0]
    assert pos and neg
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert auc >= 0.6


def test_segments_cover_every_author(spark):
    root = data_dir("sf0.01")
    seg = jobs.author_segments(spark, root)
    assert seg.count() == jobs.author_metrics(spark, root).count()
    assert seg.select(F.countDistinct("segment")).first()[0] <= 4
