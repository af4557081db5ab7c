"""Tests for the quality rules and classifier: exact counts, held-out accuracy, and host and path priors."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    replace_random_words,
    junk,
    prose,
    tokenize_words,
)
from tests.samples import make_df
from tillbook.llm.quality_classifier import (
    classify,
    drop_low_quality,
    extract_site_columns,
)
from tillbook.llm.quality_rules import apply_rules, drop_rule_breakers
from tillbook.llm.trees import BoostedTrees, IsolationForest
from tillbook.llm.word_cues import WordCues

# Invented words that stand in for real toxic terms.
TOXIC_WORDS = ("zork", "blimpwick", "grubbä")


def make_toxic_text(rng: Random, num_words: int, toxic_word: str) -> str:
    words = prose(rng, num_words).split()
    words.insert(rng.randrange(num_words), toxic_word)
    return " ".join(words)


def labels(spark, rows):
    return make_df(spark, "doc_id bigint, quality int", rows)


def make_flagged_df(spark, toxic_texts: list[str], clean_texts: list[str]):
    return documents(spark, enumerate(toxic_texts + clean_texts)).withColumn(
        "flagged", F.col("doc_id") < len(toxic_texts)
    )


def score_log_odds(spark, cues: WordCues, train_df, texts: list[str]) -> list[float]:
    log_odds, _ = cues.fit(train_df.withColumn("cues", cues.found_in()), 1_000)
    test_df = documents(spark, enumerate(texts)).withColumn("cues", cues.found_in())
    return [score for _, score in sorted(test_df.select("doc_id", log_odds).collect())]


def reference_counts(text: str | None) -> tuple:
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
        not failed,
    )


def test_counts_match_reference_and_base_rules_apply_without_labels(spark):
    rng = Random(1)
    passage = "a b c d e f g h i"
    texts = [
        *[
            "".join(rng.choices(["a ", "a ", "A ", "é<", "\n", "\n", " ", "\r"], k=300))
            for _ in range(40)
        ],
        *[
            f"{passage} {prose(rng, num_filler_words)} {passage}"
            for num_filler_words in (41, 42)
        ],
        *[prose(rng, num_words) for num_words in (19, 20, 250_000)],
        *[passage] * 2,
        *EDGE_CASE_TEXTS,
    ]
    result = apply_rules(documents(spark, enumerate(texts)), labels(spark, []))
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    assert collect_sorted_rows(result, "doc_id", *columns) == [
        (doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("drop", [drop_rule_breakers, drop_low_quality])
def test_drops_unlabelled_junk_and_keeps_unlabelled_prose(spark, drop):
    rng = Random(2)
    quality_flags = [rng.random() > 0.15 for _ in range(1_500)]
    rows = [
        (
            doc_id,
            (prose if is_good else junk)(rng, rng.randrange(30, 300)),
            rng.choice(["a", "b", None]),
        )
        for doc_id, is_good in enumerate(quality_flags)
    ]
    label_rows = [
        *enumerate(map(int, quality_flags[:900])),
        (0, None),
        (None, 0),
        (1, int(quality_flags[1])),
    ]
    edge_case_rows = [
        (None, prose(rng, 90)),
        (None, junk(rng, 90)),
        *[(-1, prose(Random(3), 90))] * 2,
        (-2, None),
        (-3, ""),
    ]
    docs_df = documents(spark, rows + edge_case_rows)
    result = drop(docs_df, labels(spark, label_rows)).cache()

    kept_counts = Counter(doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id"))
    confusion_matrix = Counter(
        (quality_flags[doc_id], doc_id in kept_counts) for doc_id in range(900, 1_500)
    )
    assert confusion_matrix[True, False] <= 0.01 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] <= 0.05 * confusion_matrix[False, False]
    assert [kept_counts[doc_id] for doc_id in (None, -1, -2, -3)] == [1, 2, 0, 0]
    assert result.columns == docs_df.columns
    assert_input_columns_preserved(result)


def test_rejects_unlabelled_toxic_texts_and_keeps_clean_texts(spark):
    rng = Random(7)
    toxic_flags = [rng.random() < 0.15 for _ in range(1_200)]
    variants = [
        f"{word}{suffix}" for word in TOXIC_WORDS for suffix in ("", "s", "ish", "er!")
    ]
    text_specs = [(is_toxic, rng.randrange(30, 300)) for is_toxic in toxic_flags]
    texts = [
        (
            make_toxic_text(rng, size, rng.choice(variants))
            if is_toxic
            else prose(rng, size)
        )
        for is_toxic, size in text_specs
    ]
    long_text = prose(rng, 200_000)
    extra_texts = [
        f"{long_text} zork",
        make_toxic_text(rng, 50, '"BLIMPWICKERY",'),
        long_text,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(
        spark,
        [
            *enumerate(texts),
            *enumerate(extra_texts, 2_000),
            (2_001, extra_texts[1]),
            (None, extra_texts[1]),
        ],
    )
    label_rows = [(doc_id, 1, int(toxic_flags[doc_id])) for doc_id in range(800)]
    edge_case_labels = [
        (None, 1, 1),
        (0, None, None),
        label_rows[1],
        *[(doc_id, 1, 0) for doc_id in range(2_003, 2_010)],
    ]
    labels_df = make_df(
        spark, "doc_id bigint, quality int, toxic int", label_rows + edge_case_labels
    )

    predictions = classify(docs_df, labels_df).collect()
    flagged_counts = Counter(row.doc_id for row in predictions if row.toxicity > 0.5)
    assert flagged_counts == Counter(
        [*np.flatnonzero(toxic_flags).tolist(), 2_000, 2_001, 2_001, None]
    )
    assert not any(row.kept for row in predictions if row.doc_id in flagged_counts)
    assert all(
        row.kept
        for row in predictions
        if row.doc_id not in flagged_counts and row.doc_id < 2_000
    )

    for no_toxicity_df in (
        classify(docs_df, labels_df, toxic_label=None),
        classify(docs_df, labels_df.where("false")),
    ):
        assert (
            collect_sorted_rows(
                no_toxicity_df.where("doc_id = 2001"), "toxicity", "kept"
            )
            == [(0.0, True)] * 2
        )


def test_toxic_near_duplicates_do_not_displace_cues_or_flag_neutral_words(spark):
    rng = Random(8)
    neutral_text = " ".join(f"{i}quux" for i in range(300))
    near_duplicates = [
        f"{replace_random_words(rng, neutral_text, 2)} zork" for _ in range(400)
    ]
    distinct_toxic_texts = [
        make_toxic_text(rng, 60, word) for word in TOXIC_WORDS for _ in range(12)
    ]
    texts = [
        *near_duplicates,
        *distinct_toxic_texts,
        *[prose(rng, 60) for _ in range(400)],
    ]
    train_df = documents(spark, enumerate(texts)).withColumn(
        "flagged", F.col("doc_id") < len(near_duplicates + distinct_toxic_texts)
    )

    cues = WordCues.screen(train_df)
    log_odds, _ = cues.fit(train_df.withColumn("cues", cues.found_in()), 1_000)
    test_df = documents(spark, enumerate([*TOXIC_WORDS, neutral_text])).withColumn(
        "cues", cues.found_in()
    )
    result = test_df.withColumn("toxic", log_odds > 0)
    assert collect_sorted_rows(result, "doc_id", "toxic") == [
        (0, True),
        (1, True),
        (2, True),
        (3, False),
    ]


def test_learns_every_toxic_word_when_many_co_occur(spark):
    rng = Random(9)
    # Invented words that stand in for real toxic terms.
    toxic_words = [f"{i:04d}zork" for i in range(2_100)]
    toxic_texts = [
        f"{prose(rng, 30)} {' '.join(rng.sample(toxic_words, len(toxic_words)))}"
        for _ in range(5)
    ]
    train_df = make_flagged_df(spark, toxic_texts, [prose(rng, 60) for _ in range(50)])

    cues = WordCues.screen(train_df)
    assert {f"{word} " for word in toxic_words} <= set(cues.terms)
    *toxic_scores, baseline_score = score_log_odds(
        spark, cues, train_df, [*toxic_words, ""]
    )
    assert min(toxic_scores) > baseline_score


def test_near_duplicate_cluster_counts_as_one_example(spark):
    rng = Random(10)
    toxic_template = prose(rng, 200)
    clean_template = prose(rng, 200)
    toxic_texts = [make_toxic_text(rng, 60, "zork") for _ in range(12)]
    toxic_texts += [
        f"{replace_random_words(rng, toxic_template, 1)} quux" for _ in range(30)
    ]
    clean_texts = [prose(rng, 60) for _ in range(100)]
    clean_texts += [
        f"{replace_random_words(rng, clean_template, 1)} zork" for _ in range(30)
    ]
    train_df = make_flagged_df(spark, toxic_texts, clean_texts)

    cues = WordCues.screen(train_df)
    assert "zork " in cues.terms and "quux " not in cues.terms
    toxic_score, neutral_score = score_log_odds(spark, cues, train_df, ["zork", "quux"])
    assert toxic_score > 0 > neutral_score


def test_site_priors_dominate_with_many_labels_and_shrink_to_global_mean_with_few(
    spark,
):
    rng = Random(4)
    quality_rates = {
        f"host{n}.example/{path}": rng.uniform(0.6, 1.0)
        for n in range(8)
        for path in ("news", "blog")
    }
    quality_rates |= {
        "spam.example/news": 0.05,
        "spam.example/blog": 0.05,
        "host0.example/ads": 0.05,
    }
    sites = [site for site in quality_rates for _ in range(60)]
    label_rows = [
        *[
            (doc_id, int(rng.random() < quality_rates[site]))
            for doc_id, site in enumerate(sites)
        ],
        (len(sites), 0),
    ]
    test_sites = [
        "host0.example/news",
        "host0.example/ads",
        "spam.example/new",
        "tiny.example/a",
        "new.example/a",
    ]
    rows = [
        *enumerate([*sites, "tiny.example/a"]),
        *[(-1, site) for site in test_sites],
    ]
    docs_df = make_df(spark, "doc_id bigint, site string", rows).withColumn(
        "text", F.lit(prose(rng, 50))
    )

    scored_df = classify(
        docs_df,
        labels(spark, label_rows),
        **extract_site_columns(F.format_string("https://%s/page", "site")),
    )
    predictions = scored_df.where("doc_id = -1").orderBy("probability").collect()
    spam_host, bad_path = sorted(predictions[:2], key=lambda row: row.host_prior)
    assert not spam_host.kept and spam_host.host_prior < 0.15
    assert not bad_path.kept and bad_path.path_prior < 0.25 < 0.45 < bad_path.host_prior
    global_mean = np.mean([quality for _, quality in label_rows])
    single_label_site, unseen_site = predictions[2:4]
    assert (
        unseen_site.path_prior == pytest.approx(global_mean, abs=0.01)
        and unseen_site.kept
    )
    assert 0.25 < single_label_site.path_prior < global_mean - 0.05


def test_isolation_forest_scores_outliers_highest():
    points = np.vstack(
        [np.random.default_rng(5).normal(size=(500, 3)), [[8, 0, 0], [0, -8, 8]]]
    )
    scores = IsolationForest.fit(points, 100, 256).score(points)
    assert set(np.argsort(scores)[-2:]) == {500, 501} and np.median(scores) < 0.5


def test_boosted_trees_learn_feature_interaction():
    x = np.random.default_rng(6).integers(0, 256, (3_000, 4))
    y = (x[:, 0] > 80) ^ (x[:, 2] > 150)
    assert (
        (BoostedTrees.fit(x[:2_000], y[:2_000]).score(x[2_000:]) > 0.5) == y[2_000:]
    ).mean() > 0.99
