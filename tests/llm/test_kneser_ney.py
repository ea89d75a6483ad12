import zlib
from collections import Counter, defaultdict
from math import log10

import pytest

from starmart.llm.kneser_ney import FALLBACK_DISCOUNTS, fit_ngram_model, score_texts
from starmart.llm.queries import document_perplexities
from tests.llm.corpora import documents, generate_text, read_stored_rows, tokenize

START, END = "<start >", "<end >"


class ReferenceKneserNeyModel:
    def __init__(self, texts, order):
        self.order = order
        self.plain = Counter(
            tuple(tokens[end - n : end])
            for tokens in ([START, *tokenize(text), END] for text in texts)
            for end in range(2, len(tokens) + 1)
            for n in range(1, min(order, end) + 1)
        )
        self.counts = Counter(ngram[1:] for ngram in self.plain if len(ngram) > 1)
        self.counts += {
            g: c for g, c in self.plain.items() if len(g) == order or g[0] == START
        }
        self.discounts = {n: self._discounts(n) for n in range(1, order + 1)}
        self.totals = Counter()
        self.freed = defaultdict(float)
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            self.freed[ngram[:-1]] += self.discounts[len(ngram)][min(count, 3)]
        self.words = {
            ngram[0]: count for ngram, count in self.plain.items() if len(ngram) == 1
        }

    def _discounts(self, order):
        n = Counter(
            count for ngram, count in self.counts.items() if len(ngram) == order
        )
        if all(n[k] for k in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
            if min(discounts) > 0:
                return 0, *discounts
        return 0, *FALLBACK_DISCOUNTS

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        lower_order_prob = self.probability(ngram[1:])
        count = self.counts[ngram]
        if not self.totals[ngram[:-1]]:
            return lower_order_prob
        discounted = count - self.discounts[len(ngram)][min(count, 3)]
        return (discounted + self.freed[ngram[:-1]] * lower_order_prob) / self.totals[
            ngram[:-1]
        ]

    def scores(self, text):
        tokens = [START, *tokenize(text), END]
        ngrams = [
            tuple(tokens[max(end - self.order, 0) : end])
            for end in range(2, len(tokens) + 1)
        ]
        counts = [self.words.get(token, 0) for token in tokens[1:]]
        smoothed_total = sum(self.words.values()) + 0.1 * (len(self.words) + 1)
        baseline = sum(log10((count + 0.1) / smoothed_total) for count in counts)
        score = sum(log10(self.probability(ngram)) for ngram in ngrams)
        return pytest.approx(
            (len(counts), sum(map(bool, counts)), baseline, score), rel=1e-9
        )


def get_scores(row):
    return (
        row.n_tokens,
        row.n_known,
        row.unigram_log10_probability,
        row.log10_probability,
    )


@pytest.mark.parametrize("order, fan_out", [(2, 256), (3, 2), (4, 256)])
def test_edge_case_scores_match_reference_model(spark, order, fan_out):
    train_texts = [
        None,
        "",
        " ",
        "One",
        "one </s> É",
        *["of the of the"] * 40,
        generate_text(1, 30_000),
    ]
    texts = [*train_texts, "never seen", "é one", generate_text(2, 500)]
    train_df = documents(spark, [(None, text) for text in train_texts])
    model = fit_ngram_model(train_df, order, shard_text_bytes=50_000, fan_out=fan_out)
    reference = ReferenceKneserNeyModel(train_texts, order)
    actual = score_texts(
        documents(spark, [(1, text) for text in texts]), model
    ).collect()
    assert len(actual) == len(texts) and model.tables[0].shards > 3
    for row in actual:
        assert get_scores(row) == reference.scores(row.text)
        assert row.perplexity == pytest.approx(
            10 ** (-row.log10_probability / row.n_tokens)
        )


def test_reference_probabilities_sum_to_one():
    reference = ReferenceKneserNeyModel([generate_text(n, 300) for n in range(5)], 3)
    for context in [
        (START,),
        ("ka", "lo"),
        ("unseen", "ka"),
        tuple(tokenize(generate_text(0, 2))),
    ]:
        probs = (
            reference.probability((*context, word))
            for word in [*reference.words, "unseen"]
        )
        assert sum(probs) == pytest.approx(1)


def test_model_fit_on_empty_input_has_no_known_tokens(spark):
    model = fit_ngram_model(documents(spark, []))
    (row,) = score_texts(documents(spark, [(1, "two words")]), model).collect()
    assert get_scores(row) == (3, 0, 0, 0)
    assert score_texts(documents(spark, []), model).count() == 0


def test_report_trains_on_90_percent_split(spark, small_source):
    texts = dict(read_stored_rows(small_source, "documents", "doc_id", "text"))
    held_out = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceKneserNeyModel(
        [texts[doc_id] for doc_id in texts.keys() - held_out], 3
    )
    actual = document_perplexities(spark, small_source).collect()
    assert {row.doc_id for row in actual if row.held_out} == held_out and len(
        actual
    ) == len(texts)
    for row in actual:
        scores = row.n_tokens, row.n_known, row.base_score, row.score
        assert scores == reference.scores(texts[row.doc_id])
        assert row.train_tokens == sum(reference.words.values())
