"""Test the sampler against exact distributions and model scores against reference token counts."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from marginloom.llm import queries
from marginloom.llm.language_model.model import LanguageModel
from marginloom.llm.language_model.seating import (
    DISCOUNTS,
    STRENGTHS,
    PitmanYorParams,
    dish_log_likelihood,
    restaurant_log_likelihood,
)
from marginloom.llm.language_model.training import fit_language_model
from tests.llm.corpus import (
    documents,
    make_documents,
    make_edge_case_rows,
    read_sample_rows,
    add_conflicting_columns,
    split_words,
)
from tests.support import collect_by_key, sample_dir

END_TOKEN = "<end of text>"


def tokenize_text(text: str | None) -> list[str]:
    return [*split_words(text, lower=True), END_TOKEN]


def compute_expected_counts(text: str | None, counts: Counter) -> tuple:
    tokens = tokenize_text(text)
    denominator = counts.total() + len(counts) + 1
    unigram_score = sum(
        math.log10((counts[token] + 1) / denominator) for token in tokens
    )
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        pytest.approx(unigram_score),
    )


def log_stirling(customers: int, discount: float) -> np.ndarray:
    """Compute log generalized Stirling numbers S(customers, t) for t = 1..customers by recurrence."""
    row = np.zeros(1)
    for num_seated in range(1, customers):
        existing_table_term = row + np.log(
            num_seated - discount * np.arange(1, num_seated + 1)
        )
        row = np.logaddexp(np.r_[existing_table_term, -np.inf], np.r_[-np.inf, row])
    return row


@pytest.mark.parametrize("customers", [1, 2, 9, 128, 129, 2000])
@pytest.mark.parametrize("weight", [0.01, 1, 30, 5000])
@pytest.mark.parametrize("discount", [0.1, 0.8])
def test_sampled_table_counts_match_conditional_distribution(
    customers, weight, discount
):
    tables = np.arange(1, customers + 1)
    log_weights = log_stirling(customers, discount) + tables * np.log(weight)
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ tables
    samples = PitmanYorParams(discount).draw_tables(
        np.full(20_000, customers),
        np.full(20_000, float(weight)),
        np.random.default_rng(0),
    )
    assert 1 <= samples.min() and samples.max() <= customers
    assert samples.mean() == pytest.approx(mean, rel=0.04)
    assert samples.std() == pytest.approx(
        np.sqrt(probs @ (tables - mean) ** 2), rel=0.1, abs=0.02
    )


def test_gibbs_sampler_converges_to_exact_posterior_for_one_restaurant():
    customers = np.array([5, 3, 2])
    parent_probs = np.array([0.5, 0.1, 0.4])
    params = PitmanYorParams(0.6, 2.0)
    seatings = np.array(list(product(*(range(1, c + 1) for c in customers))))
    posterior_weights = [
        np.prod(params.strength + params.discount * np.arange(1, tables.sum()))
        * np.prod(parent_probs**tables)
        * np.exp(
            sum(
                log_stirling(c, params.discount)[t - 1]
                for c, t in zip(customers, tables)
            )
        )
        for tables in seatings
    ]
    rng = np.random.default_rng(0)
    chains = np.ones((40_000, 3), np.int64)
    for _ in range(20):
        weights = np.outer(params.draw_openness(chains.sum(axis=1), rng), parent_probs)
        chains = params.draw_tables(
            np.tile(customers, 40_000), weights.ravel(), rng
        ).reshape(-1, 3)
    assert chains.mean(axis=0) == pytest.approx(
        np.average(seatings, 0, posterior_weights), abs=0.02
    )


@pytest.mark.parametrize(("customers", "tables"), [(7, 3), (400, 60), (400, 390)])
def test_dish_log_likelihood_matches_stirling_numbers(customers, tables):
    actual = dish_log_likelihood(np.array([customers]), np.array([tables]))[
        :: len(STRENGTHS)
    ]
    expected = np.array([log_stirling(customers, d)[tables - 1] for d in DISCOUNTS])
    assert np.diff(actual) == pytest.approx(np.diff(expected), rel=0.05, abs=0.3)


def test_recovers_known_parameters_from_simulated_seating():
    rng = np.random.default_rng(0)
    discount = 0.5
    strength = 8.0
    tables = np.ones(3000, np.int64)
    customers = rng.integers(2, 300, 3000)
    for num_seated in range(1, 300):
        is_new_table = rng.random(3000) < (strength + discount * tables) / (
            strength + num_seated
        )
        tables += is_new_table & (num_seated < customers)
    log_likelihood = dish_log_likelihood(customers, tables) + restaurant_log_likelihood(
        customers, tables
    )
    sampled_params = PitmanYorParams.draw(log_likelihood, rng)
    assert (sampled_params.discount, sampled_params.strength) == (
        pytest.approx(discount),
        strength,
    )


@pytest.fixture(scope="module")
def counting() -> list[dict]:
    """Generate documents of mostly consecutive number tokens with occasional jumps."""
    rng, texts = Random(0), []
    for _ in range(150):
        steps = rng.choices([1, 5, 12], [20, 1, 1], k=rng.randint(1, 40))
        texts.append(
            " ".join(f"N{n % 30}" for n in rng.randrange(30) + np.cumsum(steps))
        )
    return make_documents([*texts, None, "", "once"])


@pytest.fixture(scope="module")
def model(spark, counting):
    docs = add_conflicting_columns(documents(spark, counting))
    return fit_language_model(docs, burn_in=2, samples=2, block_bytes=3000)


def test_edge_case_counts_match_reference_across_shards(spark, counting, model):
    counts = Counter(token for row in counting for token in tokenize_text(row["text"]))
    assert model.summary.shards > 3
    assert (model.summary.tokens, model.summary.vocabulary) == (
        counts.total(),
        len(counts),
    )
    rows = make_edge_case_rows() + counting
    scored = model.score(add_conflicting_columns(documents(spark, rows))).collect()
    expected = [
        (row["doc_id"], *compute_expected_counts(row["text"], counts)) for row in rows
    ]

    def sort_key(row: tuple) -> str:
        return str(row[:3])

    assert sorted((row[:4] for row in scored), key=sort_key) == sorted(
        expected, key=sort_key
    )
    assert all(-math.inf < row.score < 0 and row.perplexity > 1 for row in scored)


def test_probabilities_sum_to_one_and_depend_on_context(spark, model):
    """The model backs off to the parent after an unknown word, so other terms cancel in these ratios."""
    words = [*(f"n{n}" for n in range(30)), "once", "?"]
    texts = [
        "?",
        "? n3",
        *(f"? {prefix}{word}" for prefix in ("", "n3 ") for word in words),
    ]
    scored = collect_by_key(
        model.score(documents(spark, make_documents(texts))), "doc_id"
    )
    text_probs = {
        text: 10 ** scored[doc_id]["score"] for doc_id, text in enumerate(texts)
    }
    probs_by_hash = {
        key: entry["chance"].mean()
        for row in model.words.collect()
        for key, entry in zip(
            np.frombuffer(row["keys"], "<u8"),
            np.frombuffer(row.entries, model.summary.word_entry),
        )
    }
    unseen_prob = np.mean(model.summary.unseen)
    parent_probs = {
        word: probs_by_hash.get(xxh3_64_intdigest(word.encode()), unseen_prob)
        for word in ["", *words]
    }
    joint_probs = {
        word: text_probs[f"? n3 {word}"] / text_probs[f"? {word}"] * parent_probs[word]
        for word in words
    }
    joint_probs[""] = text_probs["? n3"] / text_probs["?"] * parent_probs[""]
    assert sum(parent_probs.values()) == pytest.approx(1, rel=1e-5)
    assert sum(joint_probs.values()) / parent_probs["n3"] == pytest.approx(1, rel=1e-5)
    assert joint_probs["n4"] / parent_probs["n3"] == pytest.approx(20 / 22, abs=0.08)


def test_score_matches_closed_form_when_seating_is_unique(spark, tmp_path):
    fitted = fit_language_model(
        documents(spark, make_documents(["a b c"])), burn_in=0, samples=1
    )
    fitted.save(str(tmp_path))
    model = LanguageModel.load(spark, str(tmp_path))
    assert model.summary == fitted.summary
    child = model.summary.contexts
    parent = model.summary.parent
    unseen_prob = (parent.strength + 4 * parent.discount) / (parent.strength + 4) / 5
    known_prob = (1 - parent.discount) / (parent.strength + 4) + unseen_prob
    backoff_weight = (child.strength + child.discount) / (child.strength + 1)
    seen_bigram_prob = (1 - child.discount) / (
        child.strength + 1
    ) + backoff_weight * known_prob
    (row,) = model.score(documents(spark, make_documents(["A c new"]))).collect()
    expected = (
        seen_bigram_prob
        * (backoff_weight * known_prob)
        * (backoff_weight * unseen_prob)
        * known_prob
    )
    assert (row.score, row.perplexity) == pytest.approx(
        (math.log10(expected), expected**-0.25)
    )


def test_query_matches_reference_counts_and_beats_unigram_on_held_out_texts(spark):
    rows = read_sample_rows()
    held_out_ids = {
        row["doc_id"]
        for row in rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2
    }
    train_texts = (row["text"] for row in rows if row["doc_id"] not in held_out_ids)
    counts = Counter(token for text in train_texts for token in tokenize_text(text))
    scored = collect_by_key(
        queries.language_model_scores(spark, sample_dir("sf0.01")), "doc_id"
    )
    for row in rows:
        result = scored[row["doc_id"]]
        assert (result["held_out"], result["train_tokens"]) == (
            row["doc_id"] in held_out_ids,
            counts.total(),
        )
        metrics = result["n_tokens"], result["n_known"], result["base_score"]
        assert metrics == compute_expected_counts(row["text"], counts)
    assert sum(scored[i]["score"] - scored[i]["base_score"] for i in held_out_ids) > 0
